-- The value model's segment codes, each with its value tier and its share-of-wallet tier.
SELECT cvm, cvm_value::DOUBLE AS cvm_value, cvm_sow::DOUBLE AS cvm_sow
FROM (VALUES ('HVHIGH', 4, 4), ('HVMED', 4, 2.5), ('MVHIGH', 3, 4), ('MVMEDA', 3, 3),
             ('MVMEDB', 3, 2), ('LVHFA', 2, 4), ('LVHFB', 2, 2.5), ('LVLF', 1, 4),
             ('LVLFB', 1, 2.5), ('LOW', 2.5, 1), ('LAPSED', 0, 2.5), ('INACTIVE', 0, 1))
     AS tiers (cvm, cvm_value, cvm_sow)
