SELECT * FROM ad_click WHERE load_date <= DATE '2025-01-21'
