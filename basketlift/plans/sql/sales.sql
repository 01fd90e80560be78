-- The sales that the study knows of.
SELECT * FROM article_sales
