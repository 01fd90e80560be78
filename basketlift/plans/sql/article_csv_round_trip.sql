SELECT prod_nbr, division_nbr, article_nbr, article_name FROM article_master
