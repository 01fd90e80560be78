-- The customers under study.
SELECT * FROM attribute_responders
