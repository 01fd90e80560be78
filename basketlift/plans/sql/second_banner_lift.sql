-- replace: banner by variety_banner
SELECT * FROM lift_summary_load
