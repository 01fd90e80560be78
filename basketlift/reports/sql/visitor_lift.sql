-- replace: treated by store_visit_responders
SELECT * FROM customer_lift
