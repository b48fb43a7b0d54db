"""Declared schemas of the twelve retail warehouse tables.

Each table is stored as Parquet under its own name. Reading with a declared
schema skips footer inference on large folders and fixes the column types the
reports rely on: surrogate keys, ticket and order numbers are BIGINT, quantities
and calendar parts INT, money DECIMAL(7,2), GMT offset and tax rate DECIMAL(5,2).
Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column lists of each table, in stored order.
DDL: dict[str, str] = {
    "store_sales": (
        "ss_sold_date_sk BIGINT, ss_sold_time_sk BIGINT, ss_item_sk BIGINT, "
        "ss_customer_sk BIGINT, ss_cdemo_sk BIGINT, ss_hdemo_sk BIGINT, ss_addr_sk BIGINT, "
        "ss_store_sk BIGINT, ss_promo_sk BIGINT, ss_ticket_number BIGINT, ss_quantity INT, "
        "ss_wholesale_cost DECIMAL(7,2), ss_list_price DECIMAL(7,2), "
        "ss_sales_price DECIMAL(7,2), ss_ext_discount_amt DECIMAL(7,2), "
        "ss_ext_sales_price DECIMAL(7,2), ss_ext_wholesale_cost DECIMAL(7,2), "
        "ss_ext_list_price DECIMAL(7,2), ss_ext_tax DECIMAL(7,2), "
        "ss_coupon_amt DECIMAL(7,2), ss_net_paid DECIMAL(7,2), "
        "ss_net_paid_inc_tax DECIMAL(7,2), ss_net_profit DECIMAL(7,2)"
    ),
    "store_returns": (
        "sr_returned_date_sk BIGINT, sr_return_time_sk BIGINT, sr_item_sk BIGINT, "
        "sr_customer_sk BIGINT, sr_cdemo_sk BIGINT, sr_hdemo_sk BIGINT, sr_addr_sk BIGINT, "
        "sr_store_sk BIGINT, sr_reason_sk BIGINT, sr_ticket_number BIGINT, "
        "sr_return_quantity INT, sr_return_amt DECIMAL(7,2), sr_return_tax DECIMAL(7,2), "
        "sr_return_amt_inc_tax DECIMAL(7,2), sr_fee DECIMAL(7,2), "
        "sr_return_ship_cost DECIMAL(7,2), sr_refunded_cash DECIMAL(7,2), "
        "sr_reversed_charge DECIMAL(7,2), sr_store_credit DECIMAL(7,2), "
        "sr_net_loss DECIMAL(7,2)"
    ),
    "catalog_sales": (
        "cs_sold_date_sk BIGINT, cs_sold_time_sk BIGINT, cs_ship_date_sk BIGINT, "
        "cs_bill_customer_sk BIGINT, cs_bill_cdemo_sk BIGINT, cs_bill_hdemo_sk BIGINT, "
        "cs_bill_addr_sk BIGINT, cs_ship_customer_sk BIGINT, cs_ship_cdemo_sk BIGINT, "
        "cs_ship_hdemo_sk BIGINT, cs_ship_addr_sk BIGINT, cs_call_center_sk BIGINT, "
        "cs_catalog_page_sk BIGINT, cs_ship_mode_sk BIGINT, cs_warehouse_sk BIGINT, "
        "cs_item_sk BIGINT, cs_promo_sk BIGINT, cs_order_number BIGINT, cs_quantity INT, "
        "cs_wholesale_cost DECIMAL(7,2), cs_list_price DECIMAL(7,2), "
        "cs_sales_price DECIMAL(7,2), cs_ext_discount_amt DECIMAL(7,2), "
        "cs_ext_sales_price DECIMAL(7,2), cs_ext_wholesale_cost DECIMAL(7,2), "
        "cs_ext_list_price DECIMAL(7,2), cs_ext_tax DECIMAL(7,2), "
        "cs_coupon_amt DECIMAL(7,2), cs_ext_ship_cost DECIMAL(7,2), "
        "cs_net_paid DECIMAL(7,2), cs_net_paid_inc_tax DECIMAL(7,2), "
        "cs_net_paid_inc_ship DECIMAL(7,2), cs_net_paid_inc_ship_tax DECIMAL(7,2), "
        "cs_net_profit DECIMAL(7,2)"
    ),
    "catalog_returns": (
        "cr_returned_date_sk BIGINT, cr_returned_time_sk BIGINT, cr_item_sk BIGINT, "
        "cr_refunded_customer_sk BIGINT, cr_refunded_cdemo_sk BIGINT, "
        "cr_refunded_hdemo_sk BIGINT, cr_refunded_addr_sk BIGINT, "
        "cr_returning_customer_sk BIGINT, cr_returning_cdemo_sk BIGINT, "
        "cr_returning_hdemo_sk BIGINT, cr_returning_addr_sk BIGINT, "
        "cr_call_center_sk BIGINT, cr_catalog_page_sk BIGINT, cr_ship_mode_sk BIGINT, "
        "cr_warehouse_sk BIGINT, cr_reason_sk BIGINT, cr_order_number BIGINT, "
        "cr_return_quantity INT, cr_return_amount DECIMAL(7,2), cr_return_tax DECIMAL(7,2), "
        "cr_return_amt_inc_tax DECIMAL(7,2), cr_fee DECIMAL(7,2), "
        "cr_return_ship_cost DECIMAL(7,2), cr_refunded_cash DECIMAL(7,2), "
        "cr_reversed_charge DECIMAL(7,2), cr_store_credit DECIMAL(7,2), "
        "cr_net_loss DECIMAL(7,2)"
    ),
    "web_sales": (
        "ws_sold_date_sk BIGINT, ws_sold_time_sk BIGINT, ws_ship_date_sk BIGINT, "
        "ws_item_sk BIGINT, ws_bill_customer_sk BIGINT, ws_bill_cdemo_sk BIGINT, "
        "ws_bill_hdemo_sk BIGINT, ws_bill_addr_sk BIGINT, ws_ship_customer_sk BIGINT, "
        "ws_ship_cdemo_sk BIGINT, ws_ship_hdemo_sk BIGINT, ws_ship_addr_sk BIGINT, "
        "ws_web_page_sk BIGINT, ws_web_site_sk BIGINT, ws_ship_mode_sk BIGINT, "
        "ws_warehouse_sk BIGINT, ws_promo_sk BIGINT, ws_order_number BIGINT, "
        "ws_quantity INT, ws_wholesale_cost DECIMAL(7,2), ws_list_price DECIMAL(7,2), "
        "ws_sales_price DECIMAL(7,2), ws_ext_discount_amt DECIMAL(7,2), "
        "ws_ext_sales_price DECIMAL(7,2), ws_ext_wholesale_cost DECIMAL(7,2), "
        "ws_ext_list_price DECIMAL(7,2), ws_ext_tax DECIMAL(7,2), "
        "ws_coupon_amt DECIMAL(7,2), ws_ext_ship_cost DECIMAL(7,2), "
        "ws_net_paid DECIMAL(7,2), ws_net_paid_inc_tax DECIMAL(7,2), "
        "ws_net_paid_inc_ship DECIMAL(7,2), ws_net_paid_inc_ship_tax DECIMAL(7,2), "
        "ws_net_profit DECIMAL(7,2)"
    ),
    "web_returns": (
        "wr_returned_date_sk BIGINT, wr_returned_time_sk BIGINT, wr_item_sk BIGINT, "
        "wr_refunded_customer_sk BIGINT, wr_refunded_cdemo_sk BIGINT, "
        "wr_refunded_hdemo_sk BIGINT, wr_refunded_addr_sk BIGINT, "
        "wr_returning_customer_sk BIGINT, wr_returning_cdemo_sk BIGINT, "
        "wr_returning_hdemo_sk BIGINT, wr_returning_addr_sk BIGINT, wr_web_page_sk BIGINT, "
        "wr_reason_sk BIGINT, wr_order_number BIGINT, wr_return_quantity INT, "
        "wr_return_amt DECIMAL(7,2), wr_return_tax DECIMAL(7,2), "
        "wr_return_amt_inc_tax DECIMAL(7,2), wr_fee DECIMAL(7,2), "
        "wr_return_ship_cost DECIMAL(7,2), wr_refunded_cash DECIMAL(7,2), "
        "wr_reversed_charge DECIMAL(7,2), wr_account_credit DECIMAL(7,2), "
        "wr_net_loss DECIMAL(7,2)"
    ),
    "inventory": (
        "inv_date_sk BIGINT, inv_item_sk BIGINT, inv_warehouse_sk BIGINT, "
        "inv_quantity_on_hand INT"
    ),
    "item": (
        "i_item_sk BIGINT, i_item_id STRING, i_rec_start_date DATE, i_rec_end_date DATE, "
        "i_item_desc STRING, i_current_price DECIMAL(7,2), i_wholesale_cost DECIMAL(7,2), "
        "i_brand_id INT, i_brand STRING, i_class_id INT, i_class STRING, i_category_id INT, "
        "i_category STRING, i_manufact_id INT, i_manufact STRING, i_size STRING, "
        "i_formulation STRING, i_color STRING, i_units STRING, i_container STRING, "
        "i_manager_id INT, i_product_name STRING"
    ),
    "date_dim": (
        "d_date_sk BIGINT, d_date_id STRING, d_date DATE, d_month_seq INT, d_week_seq INT, "
        "d_quarter_seq INT, d_year INT, d_dow INT, d_moy INT, d_dom INT, d_qoy INT, "
        "d_fy_year INT, d_fy_quarter_seq INT, d_fy_week_seq INT, d_day_name STRING, "
        "d_quarter_name STRING, d_holiday STRING, d_weekend STRING, "
        "d_following_holiday STRING, d_first_dom BIGINT, d_last_dom BIGINT, "
        "d_same_day_ly BIGINT, d_same_day_lq BIGINT, d_current_day STRING, "
        "d_current_week STRING, d_current_month STRING, d_current_quarter STRING, "
        "d_current_year STRING"
    ),
    "store": (
        "s_store_sk BIGINT, s_store_id STRING, s_rec_start_date DATE, s_rec_end_date DATE, "
        "s_closed_date_sk BIGINT, s_store_name STRING, s_number_employees INT, "
        "s_floor_space INT, s_hours STRING, s_manager STRING, s_market_id INT, "
        "s_geography_class STRING, s_market_desc STRING, s_market_manager STRING, "
        "s_division_id INT, s_division_name STRING, s_company_id INT, s_company_name STRING, "
        "s_street_number STRING, s_street_name STRING, s_street_type STRING, "
        "s_suite_number STRING, s_city STRING, s_county STRING, s_state STRING, "
        "s_zip STRING, s_country STRING, s_gmt_offset DECIMAL(5,2), "
        "s_tax_precentage DECIMAL(5,2)"
    ),
    "shopper": (
        "c_customer_sk BIGINT, c_customer_id STRING, c_current_cdemo_sk BIGINT, "
        "c_current_hdemo_sk BIGINT, c_current_addr_sk BIGINT, c_first_shipto_date_sk BIGINT, "
        "c_first_sales_date_sk BIGINT, c_salutation STRING, c_first_name STRING, "
        "c_last_name STRING, c_preferred_cust_flag STRING, c_birth_day INT, "
        "c_birth_month INT, c_birth_year INT, c_birth_country STRING, c_login STRING, "
        "c_email_address STRING, c_last_review_date STRING"
    ),
    "customer_address": (
        "ca_address_sk BIGINT, ca_address_id STRING, ca_street_number STRING, "
        "ca_street_name STRING, ca_street_type STRING, ca_suite_number STRING, "
        "ca_city STRING, ca_county STRING, ca_state STRING, ca_zip STRING, "
        "ca_country STRING, ca_gmt_offset DECIMAL(5,2), ca_location_type STRING"
    ),
}

# Dimension tables that stay small as the fact tables grow.
FIXED_SIZE = ("date_dim",)

FACTS = (
    "store_sales", "store_returns", "catalog_sales", "catalog_returns",
    "web_sales", "web_returns", "inventory",
)
DIMENSIONS = ("item", "date_dim", "store", "shopper", "customer_address")
TABLES = FACTS + DIMENSIONS


def schema(name: str) -> StructType:
    """The declared StructType of one table."""
    return StructType.fromDDL(DDL[name])


def columns(name: str) -> list[str]:
    """Declared column names of one table, in order."""
    return [f.name for f in schema(name).fields]
