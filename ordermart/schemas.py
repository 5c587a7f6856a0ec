"""Warehouse table schemas and fitting rows to them.

Schemas are written once, as Spark DDL in lower snake_case. Every non-key
column is nullable; ``conform`` selects, orders and casts a DataFrame's
columns to a schema, adding typed nulls for columns the rows lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructType

from ordermart.functions.codes import whole_number


def parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def conform(df: DataFrame, ddl: str | StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types.

    A decimal that goes into an integer column must be whole: a fraction fails
    the job, where a plain cast would cut it off.
    """
    schema = parse_ddl(ddl) if isinstance(ddl, str) else ddl
    cols = []
    for field in schema.fields:
        if field.name in df.columns and isinstance(field.dataType, IntegralType) and isinstance(
                df.schema[field.name].dataType, DecimalType):
            cols.append(whole_number(field.name, field.name).cast(field.dataType).alias(field.name))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


ORDER_ITEM_FULFILLMENT_FACT = """
order_item_fulfillment_fact_id string, order_id string, order_item_seq_id string, order_status string,
external_id string, item_external_id string, order_name string, order_type_id string,
product_store_id string, sales_channel_enum_id string, entry_date timestamp, order_date timestamp,
order_date_dim_id date, shipping_charges decimal(24,4), product_id string, item_description string,
quantity bigint, cancel_quantity bigint, unit_price decimal(24,4), item_status_id string,
item_completed_date timestamp, item_completed_date_dim_id date, item_cancelled_date timestamp,
item_cancelled_date_dim_id date, item_created_date timestamp, item_approved_date timestamp,
brokered_date timestamp, brokered_comments string, shipment_method_type_id string,
ship_group_created_stamp timestamp, facility_id string, dest_contact_mech_id string,
dest_state_province_geo_id string, dest_city string, dest_address1 string, dest_postal_code string,
dest_latitude double, dest_longitude double, tracking_id_number string, shipment_id string,
shipment_input_date timestamp, shipment_approved_date timestamp, shipment_packed_date timestamp,
shipment_shipped_date timestamp, order_origin_facility_id string, origin_facility_id string,
dest_facility_id string, actual_carrier_code string, actual_cost decimal(24,4), picker_party_id string,
item_disc_per_unit decimal(24,4), fulfilled_by_user_login_id string, item_tax_amount decimal(24,4),
priority string
"""

ORDER_ADJUSTMENT_FACT = """
order_adjustment_fact_id string, order_id string, order_item_seq_id string,
shipping_charges decimal(24,4), shipping_sales_tax decimal(24,4), ext_ship_adjustment decimal(24,4),
ext_price_override decimal(24,4), ext_fees_adjustment decimal(24,4), ext_rewards decimal(24,4),
ext_trans_adjustment decimal(24,4)
"""

ORDER_FACILITY_CHANGE_FACT = """
order_facility_change_fact_id string, order_facility_change_id string, order_id string,
order_item_seq_id string, product_store_id string, shipment_method_type_id string,
from_facility_id string, facility_id string, change_datetime timestamp, change_reason_enum_id string,
comments string, change_user_login string, order_routing_id string, order_routing_name string,
routing_run_id string, routing_rule string, routing_rule_id string, routing_rule_name string,
routing_group_id string, routing_group_name string, routing_batch_id string,
router_user_login string, assignment_enum_id string
"""

ORDER_SALES_AGREEMENT = """
order_sales_agreement_id string, order_id string, order_name string, agreement_id string,
handle string, reason string, action_type string, line_type string, quantity bigint,
total_amount decimal(24,4), total_tax_amount decimal(24,4), total_discount_before_taxes decimal(24,4),
total_discount_after_taxes decimal(24,4), user_id string, first_name string, last_name string,
happened_at timestamp
"""

INVENTORY_ITEM_DETAIL_FACT = """
inventory_item_detail_fact_id string, inventory_item_id string, inventory_item_detail_seq_id string,
facility_id string, product_id string, reason_enum_id string, order_id string, order_item_seq_id string,
ship_group_seq_id string, shipment_id string, shipment_item_seq_id string, return_id string,
return_item_seq_id string, item_issuance_id string, receipt_id string,
average_cost_post_event decimal(24,4), effective_date timestamp, effective_date_dim_id date,
quantity_on_hand_diff bigint, available_to_promise_diff bigint, accounting_quantity_diff bigint,
qoh_before_diff bigint, atp_before_diff bigint, change_by_user_login string, comments string,
physical_inventory_id string
"""

TRANSFER_ORDER_ITEM_FACT = """
transfer_order_item_fact_id string, order_id string, order_name string, order_entry_date timestamp,
order_entry_date_dim_id date, order_status string, order_completion_date timestamp,
order_completion_date_dim_id date, order_cancellation_date timestamp,
order_cancellation_date_dim_id date, sales_channel_enum_id string, product_store_id string,
requested_ship_meth_type_id string, status_flow_id string, order_date timestamp,
order_date_dim_id date, order_item_seq_id string, order_item_status_id string,
order_item_creation_date timestamp, order_item_creation_date_dim_id date,
order_item_completion_date timestamp, order_item_completion_date_dim_id date,
order_item_cancellation_date timestamp, order_item_cancellation_date_dim_id date,
ordered_quantity bigint, shipped_quantity bigint, shipped_date timestamp, received_quantity bigint,
received_date timestamp, product_id string, origin_facility_id string, destination_facility_id string,
external_id string, priority string, status_user_login_id string, item_external_id string,
item_status_user_login_id string, shipment_id string, item_description string, cancel_quantity bigint
"""

DATE_DAY_DIMENSION = """
date_value date, description string, day_name string, day_of_month bigint, day_of_year bigint,
month_name string, month_of_year bigint, year_name bigint, week_of_month bigint, week_of_year bigint,
year_month_day string, year_and_month string, is_week_end string
"""

PRODUCT_DIMENSION = """
product_id string, product_type_id string, parent_type_id string, internal_name string, sku string,
upca string, product_name string, brand_name string, parent_product_id string,
parent_product_name string, primary_product_category_id string, primary_product_category_name string,
feature_color string, feature_size string, variation_type string
"""

FACILITY_DIMENSION = """
facility_id string, facility_name string, facility_type_id string, parent_type_id string,
latitude double, longitude double, city string, state_province_geo_id string, country_geo_id string,
postal_code string, address1 string
"""

ENUMERATION_DIMENSION = """
enum_id string, enum_type_id string, enum_code string, description string, enum_name string
"""

RETURN_ITEM_FACT = """
return_item_fact_id string, order_type_id string, order_name string, external_id string,
sales_channel_enum_id string, order_date timestamp, order_entry_date timestamp, priority string,
order_origin_facility_id string, product_store_id string, order_org_city string,
order_org_postal_code string, order_org_country_geo_id string, order_org_state_province_geo_id string,
order_org_municipality_geo_id string, order_org_longitude double, order_org_latitude double,
return_id string, return_item_seq_id string, external_return_id string, data_source_id string,
return_date timestamp, return_entry_date timestamp, return_type_id string, return_status_id string,
return_refunded_total decimal(24,4), destination_facility_id string, employee_id string,
created_by_user_login string, return_channel_enum_id string, return_item_status_id string,
return_item_received_date timestamp, return_item_completed_date timestamp, return_price decimal(24,4),
return_discount_amt decimal(24,4), total_tax_refund_amt decimal(24,4), return_shipping_amt decimal(24,4),
return_item_description string, return_item_type_id string, return_reason_id string,
received_quantity decimal(26,6), return_quantity decimal(26,6), received_by_user_login string,
return_shipment_id string, product_id string, order_id string, order_item_seq_id string
"""

APPEASEMENT_FACT = """
appeasement_fact_id string, order_type_id string, order_name string, external_id string,
sales_channel_enum_id string, order_date timestamp, order_entry_date timestamp, priority string,
order_origin_facility_id string, product_store_id string, order_org_city string,
order_org_postal_code string, order_org_country_geo_id string, order_org_state_province_geo_id string,
order_org_municipality_geo_id string, order_org_longitude double, order_org_latitude double,
return_id string, external_return_id string, data_source_id string, return_date timestamp,
return_entry_date timestamp, order_id string, comments string, description string, amount decimal(24,4),
return_type_id string, destination_facility_id string, employee_id string, created_by_user_login string,
return_channel_enum_id string, return_status_id string, return_refunded_total decimal(25,5)
"""
