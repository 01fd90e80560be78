SELECT * FROM customer_lines WHERE void_flag = 'N' AND lylty_card_nbr != '-1' AND crn != '-1'
