"""Declared schemas of the source tables.

Sources are always read with these schemas, never inferred, so a changed
upstream file fails loudly instead of shifting types under the features.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("receipt_nbr", T.StringType()),
    T.StructField("trans_number", T.StringType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("total_nbr_of_items", T.IntegerType()),
    T.StructField("total_price", MONEY),
    T.StructField("receipt_date", T.DateType()),
    T.StructField("receipt_time", T.StringType()),
    T.StructField("date_added", T.TimestampType()),
])

RECEIPT_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_price", MONEY),
    T.StructField("venue_item_code", T.StringType()),
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("date_added", T.TimestampType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("card_source", T.StringType()),
    T.StructField("card_nbr", T.StringType()),
    T.StructField("aid", T.StringType()),
    T.StructField("auth_code", T.StringType()),
    T.StructField("date_added", T.TimestampType()),
])

VENUE_DETAILS = T.StructType([
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("venue", T.StringType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("include", T.ArrayType(T.StringType())),
    T.StructField("exclude", T.ArrayType(T.StringType())),
    T.StructField("venue_ids", T.ArrayType(T.IntegerType())),
    T.StructField("exact_names", T.ArrayType(T.StringType())),
    T.StructField("in_basket_model", T.BooleanType()),
])

BASKET_ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
])

BASKETS = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("total_nbr_of_items", T.IntegerType()),
    T.StructField("total_price", MONEY),
    T.StructField("receipt_date", T.DateType()),
    T.StructField("receipt_time", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("card_source", T.StringType()),
    T.StructField("items", T.ArrayType(BASKET_ITEM)),
    T.StructField("submitted_at", T.TimestampType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("spend_predicted", T.DoubleType()),
    T.StructField("trips_lt_5", T.IntegerType()),
    T.StructField("spend_actual", MONEY),
])

SCHEMAS = {
    "receipts": RECEIPTS,
    "receipt_items": RECEIPT_ITEMS,
    "payments": PAYMENTS,
    "venue_details": VENUE_DETAILS,
    "category_rules": CATEGORY_RULES,
    "baskets": BASKETS,
    "model_scores": MODEL_SCORES,
}
