SELECT * FROM article_sales WHERE load_date <= DATE '2025-01-21'
