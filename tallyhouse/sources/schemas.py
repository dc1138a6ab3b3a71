"""Explicit schemas for all input and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(12, 2)
MASKED_MONEY = DecimalType(14, 2)
STRING = StringType()

LOAD_TIME = "dwh_create_date"
SOCIAL_CHANNELS = ("facebook", "instagram")
SOCIAL_METRICS = ("follows", "interactions", "link_clicks", "reach", "visits")


def build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Return the storage types of the named columns (default: all), for use with `build_schema`.

    VARCHAR lengths are validated when a feed is loaded; tables store plain strings.
    """
    types = {name: schema[name].dataType for name in names or schema.names}
    return {
        name: STRING if isinstance(dtype, VarcharType) else dtype
        for name, dtype in types.items()
    }


_CAMPAIGN_METRIC_TYPES = dict(
    total_recipients=INT,
    successful_deliveries=INT,
    soft_bounces=INT,
    hard_bounces=INT,
    total_bounces=INT,
    times_forwarded=INT,
    forwarded_opens=INT,
    unique_opens=INT,
    open_rate=DOUBLE,
    total_opens=INT,
    unique_clicks=INT,
    click_rate=DOUBLE,
    total_clicks=INT,
    email_unsubscribes=INT,
    abuse_complaints=INT,
    times_liked_on_facebook=INT,
)
CAMPAIGN_COUNTERS = tuple(
    name for name, dtype in _CAMPAIGN_METRIC_TYPES.items() if dtype == INT
)

# CSV feed schemas in load order. Fields are mapped by position, so column order matters.
FEED_SCHEMAS = {
    "bank_transactions": build_schema(
        bank_date=DATE,
        bank_transaction=VarcharType(15),
        bank_transaction_name=VarcharType(150),
        bank_memo=VarcharType(150),
        bank_amount=MONEY,
    ),
    "order_details": build_schema(
        order_num=LONG,
        cust_num=LONG,
        cust_birth_date=DATE,
        cust_first_name=VarcharType(50),
        order_taxes=MONEY,
        order_subtotal=MONEY,
        cust_last_name=VarcharType(50),
        cust_email=VarcharType(50),
        order_date=DATE,
        cust_city=VarcharType(50),
        cust_state=VarcharType(5),
        cust_zip=INT,
        cust_status=VarcharType(50),
        order_total=MONEY,
        quantity=INT,
        prod_sales_price=MONEY,
        prod_item_discount=MONEY,
        prod_retail_price=MONEY,
        prod_sku=VarcharType(50),
    ),
    "email_campaigns": build_schema(
        unique_id=VarcharType(50),
        email_title=VarcharType(255),
        email_subject=VarcharType(255),
        email_audience=VarcharType(255),
        send_date=TIMESTAMP_NTZ,
        send_weekday=VarcharType(25),
        **_CAMPAIGN_METRIC_TYPES,
    ),
    "facebook_data": build_schema(
        facebook_date=DATE,
        facebook_follows=INT,
        facebook_interactions=INT,
        facebook_link_clicks=INT,
        facebook_reach=INT,
        facebook_visits=INT,
    ),
    "instagram_data": build_schema(
        instagram_date=DATE,
        instagram_interaction=INT,
        instagram_follows=INT,
        instagram_link_clicks=INT,
        instagram_reach=INT,
        instagram_visits=INT,
    ),
}

BRONZE_SCHEMAS = {
    feed: build_schema(**get_column_types(schema))
    for feed, schema in FEED_SCHEMAS.items()
}

# Schemas of all tables that can be read from an input folder.
INPUT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    "bank_transfers": BRONZE_SCHEMAS["bank_transactions"],
    "order_exports": build_schema(
        export_no=INT, **get_column_types(FEED_SCHEMAS["order_details"])
    ),
    "feed_lines": build_schema(
        feed_name=STRING, file_name=STRING, line_no=LONG, line_text=STRING
    ),
    "special_events_calendar": build_schema(
        event_start_date=STRING, event_end_date=STRING, special_event_name=STRING
    ),
    "sensitive_terms": build_schema(term_text=STRING, term_kind=STRING),
    "location_pool": build_schema(
        place_id=LONG, place_city=STRING, place_state=STRING, place_zip=INT
    ),
}

# Schemas of the cleaned tables returned by the operators, before the load timestamp is added.
CLEANED_SCHEMAS = {
    "order_details": build_schema(
        order_num=LONG,
        order_date=DATE,
        cust_num=LONG,
        prod_sku=STRING,
        quantity=INT,
        prod_sales_price=MONEY,
        prod_item_discount=MONEY,
        order_subtotal=MONEY,
        order_taxes=MONEY,
        order_total=MONEY,
    ),
    "dim_customers": build_schema(
        cust_num=LONG,
        cust_status=STRING,
        cust_full_name=STRING,
        cust_birth_date=DATE,
        active_since=DATE,
        cust_email=STRING,
        cust_city=STRING,
        cust_state=STRING,
        cust_zip=INT,
        last_order_date=DATE,
        cust_tenure_days=INT,
        data_quality_flag=STRING,
    ),
    "dim_products": build_schema(prod_sku=STRING, prod_retail_price=MONEY),
    "revenue": build_schema(
        transaction_date=DATE,
        bank_transaction=STRING,
        transaction_name=STRING,
        transaction_amount=MASKED_MONEY,
        transaction_type=STRING,
        revenue_type=STRING,
        retail_revenue_source=STRING,
    ),
    "facebook_data": BRONZE_SCHEMAS["facebook_data"],
    "instagram_data": build_schema(
        instagram_date=DATE, **{f"instagram_{metric}": INT for metric in SOCIAL_METRICS}
    ),
    "email_campaigns": build_schema(
        unique_id=STRING,
        email_audience=STRING,
        send_date=DATE,
        send_time=STRING,
        send_weekday=STRING,
        **_CAMPAIGN_METRIC_TYPES,
    ),
    "special_events_calendar": build_schema(
        event_start_date=DATE, event_end_date=DATE, special_event_name=STRING
    ),
    "dim_date": build_schema(
        date_key=DATE,
        year=INT,
        month_num=INT,
        month_name=STRING,
        day=INT,
        day_of_week_name=STRING,
        day_of_week_num=INT,
        quarter=INT,
        week_num=INT,
        season=STRING,
        is_weekend=STRING,
        is_holiday=BooleanType(),
        special_event=STRING,
    ),
}

SILVER_SCHEMAS = {
    name: build_schema(**get_column_types(schema), **{LOAD_TIME: TIMESTAMP_NTZ})
    for name, schema in CLEANED_SCHEMAS.items()
}

# Schemas of the audit tables in which load jobs report on input data quality.
AUDIT_SCHEMAS = {
    "rejected_lines": build_schema(
        feed_name=STRING,
        file_name=STRING,
        line_no=LONG,
        reason=STRING,
        bad_column=STRING,
        line_text=STRING,
    ),
    "feed_files": build_schema(
        feed_name=STRING,
        file_name=STRING,
        data_lines=LONG,
        bad_lines=LONG,
        loaded_rows=LONG,
        status=STRING,
    ),
    "contested_event_days": build_schema(
        date_key=DATE, events=LONG, special_event=STRING
    ),
    "quality_results": build_schema(check_name=STRING, findings=LONG, status=STRING),
}

LAYER_SCHEMAS = {
    "bronze": BRONZE_SCHEMAS,
    "silver": SILVER_SCHEMAS,
    "gold": {},
    "audit": AUDIT_SCHEMAS,
}
