"""Each warehouse job against independent DuckDB SQL over the same source tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys, for the default as-of day and for a day with late arrivals
still to come.
"""

from __future__ import annotations

import datetime as dt

import pytest

from mercato.plans import jobs
from mercato.plans import reference_sql as R
from tests.helpers import data_dir, diff, duck, duck_rows, spark_rows

CASES = {
    "dim_province_full": R.DIM_PROVINCE_FULL,
    "dim_promotion_pos_full": R.DIM_PROMOTION_POS_FULL,
    "dim_promotion_refer_full": R.DIM_PROMOTION_REFER_FULL,
    "dim_sku_full": R.DIM_SKU_FULL,
    "dim_user_zip": R.DIM_USER_ZIP,
    "dwd_trade_cart_add_inc": R.DWD_TRADE_CART_ADD_INC,
    "dwd_trade_cart_full": R.DWD_TRADE_CART_FULL,
    "dwd_trade_order_detail_inc": R.DWD_TRADE_ORDER_DETAIL_INC,
    "dwd_trade_pay_detail_suc_inc": R.DWD_TRADE_PAY_DETAIL_SUC_INC,
    "dwd_trade_trade_flow_acc": R.DWD_TRADE_TRADE_FLOW_ACC,
    "dwd_traffic_page_view_inc": R.DWD_TRAFFIC_PAGE_VIEW_INC,
    "dwd_user_login_inc": R.DWD_USER_LOGIN_INC,
    "dwd_user_register_inc": R.DWD_USER_REGISTER_INC,
    "dwd_interaction_favor_add_inc": R.DWD_INTERACTION_FAVOR_ADD_INC,
    "dwd_tool_coupon_used_inc": R.DWD_TOOL_COUPON_USED_INC,
    "dws_interaction_sku_favor_add_1d": R.DWS_INTERACTION_SKU_FAVOR_ADD_1D,
    "dws_tool_user_coupon_coupon_used_1d": R.DWS_TOOL_USER_COUPON_COUPON_USED_1D,
    "dws_trade_province_order_1d": R.DWS_TRADE_PROVINCE_ORDER_1D,
    "dws_trade_province_order_nd": R.DWS_TRADE_PROVINCE_ORDER_ND,
    "dws_trade_user_cart_add_1d": R.DWS_TRADE_USER_CART_ADD_1D,
    "dws_trade_user_order_1d": R.DWS_TRADE_USER_ORDER_1D,
    "dws_trade_user_order_td": R.DWS_TRADE_USER_ORDER_TD,
    "dws_trade_user_order_td_incremental": R.DWS_TRADE_USER_ORDER_TD,
    "dws_trade_user_payment_1d": R.DWS_TRADE_USER_PAYMENT_1D,
    "dws_trade_user_sku_order_1d": R.DWS_TRADE_USER_SKU_ORDER_1D,
    "dws_trade_user_sku_order_nd": R.DWS_TRADE_USER_SKU_ORDER_ND,
    "dws_traffic_page_visitor_page_view_1d": R.DWS_TRAFFIC_PAGE_VISITOR_PAGE_VIEW_1D,
    "dws_traffic_session_page_view_1d": R.DWS_TRAFFIC_SESSION_PAGE_VIEW_1D,
    "dws_user_user_login_td": R.DWS_USER_USER_LOGIN_TD,
    "dws_user_user_login_td_incremental": R.DWS_USER_USER_LOGIN_TD,
    "ads_coupon_stats": R.ADS_COUPON_STATS,
    "ads_new_order_user_stats": R.ADS_NEW_ORDER_USER_STATS,
    "ads_order_by_province": R.ADS_ORDER_BY_PROVINCE,
    "ads_order_continuously_user_count": R.ADS_ORDER_CONTINUOUSLY_USER_COUNT,
    "ads_order_stats_by_cate": R.ADS_ORDER_STATS_BY_CATE,
    "ads_order_stats_by_province_category": R.ADS_ORDER_STATS_BY_PROVINCE_CATEGORY,
    "promotions_to_subsidy_report": R.PROMOTIONS_TO_SUBSIDY_REPORT,
    "ads_order_stats_by_tm": R.ADS_ORDER_STATS_BY_TM,
    "ads_order_to_pay_interval_avg": R.ADS_ORDER_TO_PAY_INTERVAL_AVG,
    "ads_page_path": R.ADS_PAGE_PATH,
    "users_to_profile_table": R.USERS_TO_PROFILE_TABLE,
    "carts_to_abandonment_report": R.CARTS_TO_ABANDONMENT_REPORT,
    "payments_to_settlement_report": R.PAYMENTS_TO_SETTLEMENT_REPORT,
    "orders_to_cohort_value_report": R.ORDERS_TO_COHORT_VALUE_REPORT,
    "order_summaries_late_restatement": R.ORDER_SUMMARIES_LATE_RESTATEMENT,
    "named_tables_to_province_report": R.ADS_ORDER_BY_PROVINCE,
    "orders_to_channel_attribution": R.ORDERS_TO_CHANNEL_ATTRIBUTION,
    "skus_bought_together": R.SKUS_BOUGHT_TOGETHER,
    "log_to_ad_slot_report": R.LOG_TO_AD_SLOT_REPORT,
    "ads_repeat_purchase_by_tm": R.ADS_REPEAT_PURCHASE_BY_TM,
    "ads_sku_cart_num_top3_by_cate": R.ADS_SKU_CART_NUM_TOP3_BY_CATE,
    "ads_sku_favor_count_top3_by_tm": R.ADS_SKU_FAVOR_COUNT_TOP3_BY_TM,
    "ads_traffic_stats_by_channel": R.ADS_TRAFFIC_STATS_BY_CHANNEL,
    "ads_user_action": R.ADS_USER_ACTION,
    "ads_user_retention": R.ADS_USER_RETENTION,
    "ads_user_stats": R.ADS_USER_STATS,
    "io_partition_scan": R.IO_PARTITION_SCAN,
    "io_partition_readback": R.IO_PARTITION_READBACK,
    "order_split_reconciliation": R.ORDER_SPLIT_RECONCILIATION,
    "user_longest_order_streak": R.USER_LONGEST_ORDER_STREAK,
    "log_ingest_quarantine": R.LOG_INGEST_QUARANTINE,
    "ods_quality_checks": R.ODS_QUALITY_CHECKS,
}

# The default as-of day, and an earlier day whose late rows arrive only after it.
DAYS = [None, dt.date(2025, 6, 27)]

_CONNECTIONS: dict[str, object] = {}


def _con(root: str):
    if root not in _CONNECTIONS:
        _CONNECTIONS[root] = duck(root)
    return _CONNECTIONS[root]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("day", DAYS, ids=["latest", "earlier"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, day, scale):
    root = data_dir(scale)
    as_of = jobs.resolve_day(spark, root, day)
    df = getattr(jobs, name)(spark, root, as_of)
    got = spark_rows(df)
    want = duck_rows(_con(root), R.render(CASES[name], as_of), df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_user_change_matches_sql(spark, scale):
    root = data_dir(scale)
    as_of = jobs.resolve_day(spark, root)
    df = jobs.ads_user_change(spark, root, as_of)
    got = spark_rows(df)
    want = duck_rows(_con(root), R.user_change(as_of), df.columns)
    assert got == want, diff(got, want)


def test_default_day_is_latest_common_load(spark):
    root = data_dir("sf0.001")
    as_of = jobs.resolve_day(spark, root)
    want = _con(root).sql(f"SELECT {R.LATEST_COMMON_LOAD_DAY}").fetchall()[0][0]
    assert as_of == want
