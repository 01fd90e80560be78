"""Schemas of the source tables and CSV deliveries, plus sentinel values and column codes."""

SOURCE_SCHEMAS = {
    "ad_click": "user_id string, event_time timestamp, segment_value_1 string, load_date date",
    "ad_product_group": "product_group_id string, product_group string",
    "advertiser_match_rate": "advertiser string, ref_dt date, match_rate double",
    "article_master": "prod_nbr string, division_nbr int, article_nbr string, article_name string",
    "article_sales": (
        "lylty_card_nbr string, start_txn_time timestamp, start_txn_date date, prod_nbr string, "
        "division_nbr int, checkout_nbr int, void_flag string, tot_amt_incld_gst decimal(18,2), "
        "tot_reward_incld_gst decimal(18,2), tot_net_excld_gst decimal(18,2), load_date date"
    ),
    "campaign_sales": "crn string, fw_start_date date, inc_sales decimal(18,2)",
    "card_detail": "lylty_card_nbr string, crn string, lylty_card_status int",
    "control_group": "crn string, control_start_date date, control_end_date date, control_type int",
    "customer_value": "crn string, pw_end_date date, macro_segment_curr string",
    "digital_session": (
        "session_id bigint, crn string, start_time timestamp, platform string, activity string"
    ),
    "identity_map": "user_id string, crn string, effective_time timestamp, expiry_time timestamp",
    "offer_use": "offer_nbr bigint, crn string, use_date date, article_nbr string",
    "product_advertised": (
        "product_id string, product_category_level1 string, product_category_level2 string, "
        "product_category_level3 string, product_category_level4 string, "
        "product_type_level1 string, product_type_level2 string, product_type_level3 string"
    ),
}

SUMMARY_SCHEMA = (
    "ref_dt date, tot_sale double, off_sales double, onl_sales double, inc_sale double, "
    "btl_inc_sale double, net_inc_sale double, match_rate double"
)
CHANNEL_LIFT_SCHEMA = (
    "ref_dt date, tot_sale double, sales_cap double, sales_factor double, net_inc_sale double, "
    "web_sessions double, app_sessions double, web_app_ratio double, web_inc_sales double, "
    "app_inc_sales double, total_web_app_inc_sales double"
)
_CHANNEL_SUM_FIELDS = "web_inc_sales_sum double, app_inc_sales_sum double, web_app_inc_sales_sum double, final_sum double"
COMBINED_LIFT_SCHEMA = (
    f"ref_dt date, total_sales double, base_inc_sales double, {_CHANNEL_SUM_FIELDS}"
)
DIGITAL_RESULTS_SCHEMA = (
    "ref_dt date, total_sales double, offline_sales double, online_sales double, "
    "online_sales_btl_inc_sales double, online_sales_net_inc_sales double, total_inc_sales double, "
    f"btl_inc_sales double, net_inc_sales double, base_inc_sales double, {_CHANNEL_SUM_FIELDS}"
)

# Sentinel IDs for a missing card, customer or device.
UNKNOWN_ID = "0"
UNASSIGNED_ID = "-1"
PLACEHOLDER_IDS = (UNKNOWN_ID, UNASSIGNED_ID)

# Codes used in checkout_nbr, void_flag, lylty_card_status, control_type and platform.
ONLINE_CHECKOUT = 100
SOLD, VOIDED = "N", "Y"
ACTIVE_CARD = 1
MARKETING_HOLDOUT = 1
PLATFORMS = ("web", "app")
