"""Independent DuckDB statements of what each deterministic query returns.

Each statement reads the raw feeds as views named after their tables and
restates the cleaning and modelling rules in plain SQL. Tests run them next
to the Spark jobs and compare the results as multisets. They are test
oracles only: the jobs never use them.
"""

from __future__ import annotations

_WS = "' ' || chr(9)"


def _int(col: str, sql_type: str) -> str:
    s = f"trim({col}, {_WS})"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {sql_type}) END"


def _money(col: str) -> str:
    s = f"trim({col}, {_WS})"
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({s}, '{pattern}') THEN TRY_CAST({s} AS DECIMAL(10,2)) END"


def _text(col: str) -> str:
    return f"trim({col}, ' ')"


_CTES: dict[str, str] = {}
_CTES["s_campaign_desc"] = f"""
SELECT DISTINCT * FROM (
  SELECT {_text('description')} AS description, {_int('campaign', 'SMALLINT')} AS campaign,
         {_int('start_day', 'SMALLINT')} AS start_day, {_int('end_day', 'SMALLINT')} AS end_day
  FROM campaign_desc) WHERE campaign IS NOT NULL"""
_CTES["s_campaign_table"] = f"""
SELECT DISTINCT * FROM (
  SELECT {_text('description')} AS description, {_int('household_key', 'INTEGER')} AS household_key,
         {_int('campaign', 'SMALLINT')} AS campaign
  FROM campaign_table) WHERE household_key IS NOT NULL AND campaign IS NOT NULL"""
_CTES["s_coupon"] = f"""
SELECT DISTINCT * FROM (
  SELECT {_text('coupon_upc')} AS coupon_upc, {_int('product_id', 'INTEGER')} AS product_id,
         {_int('campaign', 'SMALLINT')} AS campaign
  FROM coupon) WHERE product_id IS NOT NULL AND campaign IS NOT NULL"""
_CTES["s_coupon_redempt"] = f"""
SELECT DISTINCT * FROM (
  SELECT {_int('household_key', 'INTEGER')} AS household_key, {_int('day', 'SMALLINT')} AS day,
         {_text('coupon_upc')} AS coupon_upc, {_int('campaign', 'SMALLINT')} AS campaign
  FROM coupon_redempt) WHERE household_key IS NOT NULL AND day IS NOT NULL AND campaign IS NOT NULL"""
_ATTRS = ["age_group", "marital_status_group", "income_level", "homeownership_status",
          "household_composition", "household_size", "kid_category"]
_CTES["s_hh_demographic"] = f"""
SELECT DISTINCT {', '.join(f"{_text(a)} AS {a}" for a in _ATTRS)}, CAST(household_key AS BIGINT) AS household_key
FROM hh_demographic"""
_CTES["s_product"] = f"""
SELECT DISTINCT * FROM (
  SELECT {_int('product_id', 'INTEGER')} AS product_id, {_int('manufacturer', 'INTEGER')} AS manufacturer,
         {_text('department')} AS department, {_text('brand')} AS brand,
         {_text('commodity_desc')} AS commodity_desc, {_text('sub_commodity_desc')} AS sub_commodity_desc,
         {_text('curr_size_of_product')} AS curr_size_of_product,
         CASE WHEN {_text('commodity_desc')} IS NULL OR {_text('commodity_desc')} = ''
                   OR upper({_text('commodity_desc')}) = 'UNKNOWN' THEN 1 ELSE 0 END AS is_unknown_product
  FROM product) WHERE product_id IS NOT NULL AND manufacturer IS NOT NULL"""
_CTES["s_transactions"] = f"""
SELECT * FROM (
  SELECT {_int('household_key', 'INTEGER')} AS household_key, {_int('basket_id', 'BIGINT')} AS basket_id,
         {_int('day', 'SMALLINT')} AS day, {_int('product_id', 'INTEGER')} AS product_id,
         {_int('quantity', 'INTEGER')} AS quantity,
         coalesce({_money('sales_value')}, CAST(0 AS DECIMAL(10,2))) AS sales_value,
         {_int('store_id', 'INTEGER')} AS store_id,
         coalesce({_money('retail_disc')}, CAST(0 AS DECIMAL(10,2))) AS retail_disc,
         {_int('trans_time', 'SMALLINT')} AS trans_time, {_int('week_no', 'SMALLINT')} AS week_no,
         {_money('coupon_disc')} AS coupon_disc, {_money('coupon_match_disc')} AS coupon_match_disc
  FROM transaction_data)
WHERE household_key IS NOT NULL AND basket_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL"""
_CTES["s_causal_data"] = f"""
SELECT product_id, store_id, week_no,
       coalesce(max(d), '0') AS display, coalesce(max(m), '0') AS mailer,
       CASE WHEN max(d) IS NULL THEN 1 ELSE 0 END AS is_unknown_display_code,
       CASE WHEN max(m) IS NULL THEN 1 ELSE 0 END AS is_unknown_mailer_code,
       CASE WHEN count(DISTINCT d) > 1 OR count(DISTINCT m) > 1 THEN 1 ELSE 0 END AS is_ambiguous_promotion
FROM (
  SELECT {_int('product_id', 'INTEGER')} AS product_id, {_int('store_id', 'INTEGER')} AS store_id,
         {_int('week_no', 'SMALLINT')} AS week_no,
         nullif({_text('display')}, '0') AS d, nullif({_text('mailer')}, '0') AS m
  FROM causal_data)
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND week_no IS NOT NULL
GROUP BY product_id, store_id, week_no"""
_CTES["s_households"] = f"""
SELECT * FROM s_hh_demographic
UNION ALL
SELECT 'Unknown', 'U', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', k.household_key
FROM (SELECT DISTINCT CAST(household_key AS BIGINT) AS household_key FROM s_transactions) k
WHERE NOT EXISTS (SELECT 1 FROM s_hh_demographic h WHERE h.household_key = k.household_key)"""
_CTES["windows"] = """
SELECT t.household_key, t.campaign, c.start_day, c.end_day
FROM s_campaign_table t JOIN s_campaign_desc c ON t.campaign = c.campaign"""
_CTES["flagged"] = """
SELECT t.*, CASE WHEN EXISTS (SELECT 1 FROM windows w WHERE w.household_key = t.household_key
                               AND t.day BETWEEN w.start_day AND w.end_day) THEN 1 ELSE 0 END AS in_campaign
FROM s_transactions t"""
_CTES["period_spend"] = """
SELECT f.household_key, p.commodity_desc AS category, f.in_campaign,
       CAST(sum(f.sales_value) AS DECIMAL(38,2)) AS total_spend, count(DISTINCT f.day) AS distinct_days
FROM flagged f JOIN s_product p ON f.product_id = p.product_id
GROUP BY f.household_key, p.commodity_desc, f.in_campaign"""
_CTES["period_pivot"] = """
SELECT household_key, category,
       max(CASE WHEN in_campaign = 0 THEN total_spend END) AS baseline_spend,
       max(CASE WHEN in_campaign = 0 THEN distinct_days END) AS baseline_days,
       max(CASE WHEN in_campaign = 1 THEN total_spend END) AS campaign_spend,
       max(CASE WHEN in_campaign = 1 THEN distinct_days END) AS campaign_days
FROM period_spend GROUP BY household_key, category"""


def _rate(spend: str, days: str) -> str:
    cents = f"CAST({spend} * 100 AS HUGEINT)"
    millionths = f"sign({cents}) * ((abs({cents}) * 20000 + {days}) // (2 * {days}))"
    return f"CAST(CAST({millionths} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6))"


_CTES["campaign_lift"] = f"""
SELECT household_key, category, baseline_spend, baseline_days, campaign_spend, campaign_days,
       {_rate('baseline_spend', 'baseline_days')} AS baseline_spend_per_day,
       {_rate('campaign_spend', 'campaign_days')} AS campaign_spend_per_day,
       CAST({_rate('campaign_spend', 'campaign_days')} - {_rate('baseline_spend', 'baseline_days')} AS DECIMAL(38,6))
         AS lift_per_day,
       CASE WHEN upper(category) = 'COUPON/MISC ITEMS' THEN 1 ELSE 0 END AS is_catchall_category
FROM period_pivot WHERE baseline_days >= 5 AND campaign_days >= 5"""
_CTES["enriched"] = """
SELECT t.*, p.department, p.commodity_desc, p.sub_commodity_desc
FROM s_transactions t LEFT JOIN s_product p ON t.product_id = p.product_id"""
_CTES["lift_raw"] = """
SELECT f.household_key, p.commodity_desc AS category,
       CAST(coalesce(sum(CASE WHEN f.in_campaign = 0 THEN f.sales_value END), 0) AS DECIMAL(38,2)) AS baseline_spend,
       CAST(coalesce(sum(CASE WHEN f.in_campaign = 1 THEN f.sales_value END), 0) AS DECIMAL(38,2)) AS campaign_spend,
       count(CASE WHEN f.in_campaign = 0 THEN 1 END) AS base_lines,
       count(CASE WHEN f.in_campaign = 1 THEN 1 END) AS camp_lines
FROM flagged f LEFT JOIN s_product p ON f.product_id = p.product_id
WHERE p.commodity_desc IS NOT NULL
GROUP BY f.household_key, p.commodity_desc"""
_CTES["active_days"] = """
SELECT household_key, in_campaign, count(DISTINCT day) AS num_days FROM flagged GROUP BY household_key, in_campaign"""
_CTES["lift_days"] = """
SELECT r.household_key, r.category, r.baseline_spend, r.campaign_spend,
       CASE WHEN r.base_lines > 0 THEN coalesce(b.num_days, 0) ELSE 0 END AS baseline_days,
       CASE WHEN r.camp_lines > 0 THEN coalesce(c.num_days, 0) ELSE 0 END AS campaign_days
FROM lift_raw r
LEFT JOIN active_days b ON b.household_key = r.household_key AND b.in_campaign = 0
LEFT JOIN active_days c ON c.household_key = r.household_key AND c.in_campaign = 1"""
_CTES["lift_household_days"] = """
SELECT household_key, category, baseline_spend, campaign_spend, baseline_days, campaign_days,
       CASE WHEN baseline_days = 0 THEN 0.0 ELSE CAST(baseline_spend AS DOUBLE) / baseline_days END
         AS baseline_spend_per_day,
       CASE WHEN campaign_days = 0 THEN 0.0 ELSE CAST(campaign_spend AS DOUBLE) / campaign_days END
         AS campaign_spend_per_day,
       (CASE WHEN campaign_days = 0 THEN 0.0 ELSE CAST(campaign_spend AS DOUBLE) / campaign_days END)
       - (CASE WHEN baseline_days = 0 THEN 0.0 ELSE CAST(baseline_spend AS DOUBLE) / baseline_days END)
         AS lift_per_day
FROM lift_days"""
_CTES["lift_reliable"] = """
SELECT * FROM lift_household_days WHERE baseline_days >= 5 AND campaign_days >= 5"""
_CTES["calendar"] = """
SELECT CAST(i AS SMALLINT) AS day_number, CAST(DATE '2020-01-01' + CAST(i - 1 AS INTEGER) AS DATE) AS calendar_date
FROM range(1, 720) r(i)"""
_CTES["dim_date"] = """
SELECT day_number, calendar_date, CAST(year(calendar_date) AS INTEGER) AS year,
       CAST(quarter(calendar_date) AS INTEGER) AS quarter, CAST(month(calendar_date) AS INTEGER) AS month_number,
       monthname(calendar_date) AS month_name, CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS day_of_week_number,
       dayname(calendar_date) AS day_name,
       CASE WHEN dayofweek(calendar_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CAST(ceil(day_number / 7.0) AS INTEGER) AS week_no
FROM calendar"""
_CTES["week_lookup"] = """
SELECT week_no, min(calendar_date) AS week_start_date, max(calendar_date) AS week_end_date
FROM dim_date GROUP BY week_no"""
_CTES["dim_campaign"] = """
SELECT c.campaign AS campaign_id, c.description AS campaign_type, c.start_day, c.end_day,
       s.calendar_date AS start_date, e.calendar_date AS end_date,
       CAST(c.end_day AS INTEGER) - CAST(c.start_day AS INTEGER) + 1 AS duration_days
FROM s_campaign_desc c JOIN calendar s ON s.day_number = c.start_day JOIN calendar e ON e.day_number = c.end_day"""
_CTES["dim_coupon"] = """
SELECT c.coupon_upc, c.product_id, c.campaign AS campaign_id, d.campaign_type
FROM s_coupon c LEFT JOIN dim_campaign d ON d.campaign_id = c.campaign"""
_CTES["fact_coupon_redemption"] = """
SELECT r.household_key, r.day AS day_number, r.coupon_upc, r.campaign AS campaign_id, d.product_id, d.campaign_type,
       concat_ws('-', coalesce(CAST(r.household_key AS VARCHAR), ''), coalesce(CAST(r.day AS VARCHAR), ''),
                 coalesce(r.coupon_upc, ''), coalesce(CAST(r.campaign AS VARCHAR), '')) AS redemption_event_key
FROM s_coupon_redempt r LEFT JOIN dim_coupon d ON d.coupon_upc = r.coupon_upc AND d.campaign_id = r.campaign"""
_CTES["fact_store_promotion"] = """
SELECT c.product_id, c.store_id, c.week_no, w.week_start_date, w.week_end_date,
       c.display AS display_code, c.mailer AS mailer_code, c.is_unknown_mailer_code
FROM s_causal_data c LEFT JOIN week_lookup w ON w.week_no = c.week_no"""
_CTES["dim_household"] = """
SELECT household_key, age_group, marital_status_group AS marital_status, income_level, homeownership_status,
       household_composition, household_size, kid_category,
       CASE WHEN upper(age_group) = 'UNKNOWN' THEN 1 ELSE 0 END AS is_unknown_household
FROM s_households"""
_CTES["household_sample"] = """
SELECT * FROM s_transactions
WHERE household_key IN (SELECT DISTINCT household_key FROM s_campaign_table ORDER BY household_key LIMIT 20)
ORDER BY household_key NULLS FIRST, basket_id NULLS FIRST, day NULLS FIRST, product_id NULLS FIRST,
         quantity NULLS FIRST, sales_value NULLS FIRST, store_id NULLS FIRST, retail_disc NULLS FIRST,
         trans_time NULLS FIRST, week_no NULLS FIRST, coupon_disc NULLS FIRST, coupon_match_disc NULLS FIRST
LIMIT 20000"""


def _report(table: str, check: str, columns: str, observed: str, expected: str, ok: str,
            source: str, failing: str = "FAIL") -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{columns}' AS columns, "
            f"CAST({observed} AS BIGINT) AS observed, CAST({expected} AS BIGINT) AS expected, "
            f"CASE WHEN {ok} THEN 'PASS' ELSE '{failing}' END AS status FROM {source}")


_LINE_ORDER = ("household_key NULLS FIRST, basket_id NULLS FIRST, day NULLS FIRST, product_id NULLS FIRST, "
               "quantity NULLS FIRST, sales_value NULLS FIRST, store_id NULLS FIRST, retail_disc NULLS FIRST, "
               "trans_time NULLS FIRST, week_no NULLS FIRST, coupon_disc NULLS FIRST, coupon_match_disc NULLS FIRST")

_BODIES: dict[str, str] = {
    "silver_campaign_desc": "SELECT * FROM s_campaign_desc",
    "silver_campaign_table": "SELECT * FROM s_campaign_table",
    "silver_causal_data": "SELECT * FROM s_causal_data",
    "silver_coupon": "SELECT * FROM s_coupon",
    "silver_coupon_redempt": "SELECT * FROM s_coupon_redempt",
    "silver_hh_demographic": "SELECT * FROM s_hh_demographic",
    "silver_product": "SELECT * FROM s_product",
    "silver_transactions": "SELECT * FROM s_transactions",
    "silver_unknown_households": "SELECT * FROM s_households",
    "calendar_seed": "SELECT * FROM calendar",
    "dim_date": "SELECT * FROM dim_date",
    "week_lookup": "SELECT * FROM week_lookup",
    "dim_household": "SELECT * FROM dim_household",
    "dim_product": """SELECT product_id, department, commodity_desc, sub_commodity_desc, manufacturer, brand,
                      curr_size_of_product, is_unknown_product FROM s_product""",
    "dim_campaign": "SELECT * FROM dim_campaign",
    "dim_store": "SELECT store_id FROM s_transactions UNION SELECT store_id FROM s_causal_data",
    "dim_coupon": "SELECT * FROM dim_coupon",
    "fact_transactions": """SELECT household_key, basket_id, day AS day_number, product_id, store_id, trans_time,
                            week_no, quantity, sales_value, retail_disc, coupon_disc, coupon_match_disc
                            FROM s_transactions""",
    "fact_coupon_redemption": "SELECT * FROM fact_coupon_redemption",
    "fact_store_promotion": "SELECT * FROM fact_store_promotion",
    "exposure_windows": "SELECT * FROM windows",
    "campaign_window_lengths": """SELECT *, CAST(end_day AS INTEGER) - CAST(start_day AS INTEGER) AS length
                                  FROM windows""",
    "exposure_flag": "SELECT * FROM flagged",
    "exposure_counts": "SELECT in_campaign, count(*) AS lines FROM flagged GROUP BY in_campaign",
    "period_spend": "SELECT * FROM period_spend",
    "period_pivot": "SELECT * FROM period_pivot",
    "fact_campaign_lift": "SELECT * FROM campaign_lift",
    "lift_raw": """SELECT household_key, category, baseline_spend, campaign_spend,
                   CAST(campaign_spend - baseline_spend AS DECIMAL(38,2)) AS lift FROM lift_raw""",
    "household_active_days": "SELECT * FROM active_days",
    "lift_household_days": "SELECT * FROM lift_household_days",
    "lift_reliable": "SELECT * FROM lift_reliable",
    "lift_top": """SELECT * FROM lift_reliable
                   ORDER BY lift_per_day DESC, household_key ASC, category ASC LIMIT 10""",
    "lift_bottom": """SELECT * FROM lift_reliable
                      ORDER BY lift_per_day ASC, household_key ASC, category ASC LIMIT 10""",
    "lift_days_histogram": """SELECT campaign_days, count(*) AS pairs FROM lift_household_days
                              GROUP BY campaign_days ORDER BY campaign_days LIMIT 10""",
    "lift_reliability_summary": """SELECT count(*) AS total,
                                   count(*) FILTER (WHERE baseline_days >= 5 AND campaign_days >= 5) AS reliable,
                                   count(*) - count(*) FILTER (WHERE baseline_days >= 5 AND campaign_days >= 5)
                                     AS dropped FROM lift_household_days""",
    "product_enrichment": "SELECT * FROM enriched",
    "join_coverage": "SELECT count(*) FILTER (WHERE commodity_desc IS NULL) AS missing FROM enriched",
    "household_drilldown": """SELECT f.household_key, f.basket_id, f.day, f.product_id, f.sales_value,
                              p.commodity_desc, f.in_campaign
                              FROM flagged f LEFT JOIN s_product p ON f.product_id = p.product_id
                              WHERE f.household_key = 1""",
    "row_sample": f"""SELECT * FROM s_transactions
                     WHERE household_key IN (SELECT household_key FROM s_campaign_table)
                     ORDER BY {_LINE_ORDER} LIMIT 1000""",
    "household_sample": "SELECT * FROM household_sample",
    "sample_coverage": """SELECT count(DISTINCT household_key) AS households,
                          CAST(max(day) AS INTEGER) - CAST(min(day) AS INTEGER) AS day_span FROM household_sample""",
    "table_read": "SELECT household_key, day, product_id, sales_value FROM s_transactions",
    "category_lift_summary": """SELECT category, count(*) AS households,
                                CAST(sum(baseline_spend) AS DECIMAL(38,2)) AS baseline_spend,
                                CAST(sum(campaign_spend) AS DECIMAL(38,2)) AS campaign_spend,
                                CAST(sum(lift_per_day) AS DOUBLE) / count(lift_per_day) AS avg_lift_per_day,
                                count(*) FILTER (WHERE lift_per_day > 0) AS positive,
                                CASE WHEN upper(category) = 'COUPON/MISC ITEMS' THEN 1 ELSE 0 END
                                  AS is_catchall_category
                                FROM campaign_lift GROUP BY category""",
    "lift_by_demographic": """SELECT h.age_group, count(*) AS pairs, count(DISTINCT l.household_key) AS households,
                              CAST(sum(l.lift_per_day) AS DOUBLE) / count(l.lift_per_day) AS avg_lift_per_day
                              FROM campaign_lift l LEFT JOIN dim_household h ON h.household_key = l.household_key
                              GROUP BY h.age_group""",
    "campaign_redemption_summary": """
        WITH t AS (SELECT DISTINCT campaign, household_key FROM s_campaign_table),
             r AS (SELECT campaign_id AS campaign, household_key, redemption_event_key FROM fact_coupon_redemption),
             c AS (SELECT campaign FROM t UNION SELECT campaign FROM r)
        SELECT c.campaign,
               (SELECT count(*) FROM t WHERE t.campaign = c.campaign) AS targeted_households,
               (SELECT count(DISTINCT household_key) FROM r WHERE r.campaign = c.campaign) AS redeeming_households,
               (SELECT count(DISTINCT redemption_event_key) FROM r WHERE r.campaign = c.campaign) AS redemption_events,
               (SELECT count(DISTINCT r.household_key) FROM r WHERE r.campaign = c.campaign
                  AND EXISTS (SELECT 1 FROM t WHERE t.campaign = r.campaign AND t.household_key = r.household_key))
                 AS redeeming_targeted
        FROM c""",
    "promoted_line_sales": """
        SELECT t.week_no, count(*) AS lines, CAST(sum(t.sales_value) AS DECIMAL(38,2)) AS sales,
               count(*) FILTER (WHERE c.display <> '0' OR c.mailer <> '0') AS promoted_lines,
               CAST(coalesce(sum(t.sales_value) FILTER (WHERE c.display <> '0' OR c.mailer <> '0'), 0)
                    AS DECIMAL(38,2)) AS promoted_sales
        FROM s_transactions t LEFT JOIN s_causal_data c
          ON c.product_id = t.product_id AND c.store_id = t.store_id AND c.week_no = t.week_no
        WHERE t.week_no IS NOT NULL GROUP BY t.week_no""",
    "store_week_promotion_summary": """
        SELECT store_id, week_no, count(*) AS products, count(*) FILTER (WHERE display <> '0') AS on_display,
               count(*) FILTER (WHERE mailer <> '0') AS in_mailer,
               count(*) FILTER (WHERE is_ambiguous_promotion = 1) AS ambiguous
        FROM s_causal_data GROUP BY store_id, week_no""",
    "campaign_targeting_reach": """
        WITH w AS (SELECT DISTINCT campaign, start_day, end_day, household_key FROM windows),
             inside AS (SELECT w.campaign, w.start_day, w.end_day, t.household_key, t.sales_value
                        FROM w JOIN s_transactions t ON t.household_key = w.household_key
                         AND t.day BETWEEN w.start_day AND w.end_day)
        SELECT g.campaign, g.start_day, g.end_day, g.targeted_households,
               coalesce(i.active_households, 0) AS active_households,
               CAST(coalesce(i.window_sales, 0) AS DECIMAL(38,2)) AS window_sales
        FROM (SELECT campaign, start_day, end_day, count(*) AS targeted_households FROM w
              GROUP BY campaign, start_day, end_day) g
        LEFT JOIN (SELECT campaign, start_day, end_day, count(DISTINCT household_key) AS active_households,
                          sum(sales_value) AS window_sales FROM inside GROUP BY campaign, start_day, end_day) i
          ON i.campaign = g.campaign AND i.start_day = g.start_day AND i.end_day = g.end_day""",
    "table_profile": """
        SELECT column_name, 'string' AS data_type, non_null, rows FROM (
          SELECT unnest(['household_key', 'basket_id', 'day', 'product_id', 'quantity', 'sales_value', 'store_id',
                         'retail_disc', 'trans_time', 'week_no', 'coupon_disc', 'coupon_match_disc']) AS column_name,
                 unnest([count(household_key), count(basket_id), count(day), count(product_id), count(quantity),
                         count(sales_value), count(store_id), count(retail_disc), count(trans_time), count(week_no),
                         count(coupon_disc), count(coupon_match_disc)]) AS non_null,
                 count(*) AS rows
          FROM transaction_data)""",
    "dq_not_null": """
        SELECT 'transaction_data' AS table_name, 'not_null' AS check_name, c AS columns, n AS observed,
               CAST(0 AS BIGINT) AS expected, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
               CASE WHEN total = 0 THEN 0.0 ELSE n / total END AS null_rate
        FROM (SELECT unnest(['household_key', 'product_id', 'basket_id', 'day']) AS c,
                     unnest([count(*) FILTER (WHERE household_key IS NULL), count(*) FILTER (WHERE product_id IS NULL),
                             count(*) FILTER (WHERE basket_id IS NULL), count(*) FILTER (WHERE day IS NULL)]) AS n,
                     count(*) AS total FROM s_transactions)""",
    "dq_unique_key": _report("transaction_data", "unique_key", "household_key, basket_id, product_id, day",
                             "n", "0", "n = 0",
                             "(SELECT count(*) AS n FROM (SELECT 1 FROM s_transactions GROUP BY household_key, "
                             "basket_id, product_id, day HAVING count(*) > 1))"),
    "dq_foreign_key": (
        _report("transaction_data", "foreign_key", "product_id", "n", "0", "n = 0",
                "(SELECT count(*) AS n FROM s_transactions t WHERE t.product_id IS NOT NULL AND NOT EXISTS "
                "(SELECT 1 FROM s_product p WHERE p.product_id = t.product_id))")
        + " UNION ALL "
        + _report("transaction_data", "foreign_key", "household_key", "n", "0", "n = 0",
                  "(SELECT count(*) AS n FROM s_transactions t WHERE t.household_key IS NOT NULL AND NOT EXISTS "
                  "(SELECT 1 FROM s_households h WHERE h.household_key = t.household_key))")),
    "dq_lookup_resolved": _report("fact_coupon_redemption", "lookup_resolved", "product_id", "n", "0", "n = 0",
                                  "(SELECT count(*) FILTER (WHERE product_id IS NULL) AS n FROM fact_coupon_redemption)"),
    "dq_flag_consistency": _report("causal_data", "flag_consistency", "mailer, is_unknown_mailer_code", "n", "0",
                                   "n = 0", "(SELECT count(*) FILTER (WHERE (mailer = '0') <> (is_unknown_mailer_code = 1))"
                                   " AS n FROM s_causal_data)"),
    "dq_expected_count": _report("causal_data", "expected_count", "is_unknown_mailer_code", "n", "11534183",
                                 "n = 11534183",
                                 "(SELECT count(*) FILTER (WHERE is_unknown_mailer_code = 1) AS n FROM s_causal_data)"),
    "dq_join_safety": _report("causal_data", "join_safety", "product_id, store_id, week_no", "n", "0", "n = 0",
                              "(SELECT count(*) AS n FROM (SELECT 1 FROM s_causal_data GROUP BY product_id, store_id, "
                              "week_no HAVING count(*) > 1))", failing="NOTE"),
    "dq_row_count_match": " UNION ALL ".join(
        _report(t, "row_count_match", "", "o", "e", "o = e",
                f"(SELECT (SELECT count(*) FROM {a}) AS o, (SELECT count(*) FROM {b}) AS e)")
        for t, a, b in [("dim_campaign", "dim_campaign", "s_campaign_desc"),
                        ("dim_household", "s_households", "s_households"),
                        ("dim_product", "s_product", "s_product"),
                        ("fact_transactions", "s_transactions", "s_transactions"),
                        ("fact_store_promotion", "fact_store_promotion", "s_causal_data")]),
    "dq_sum_match": """SELECT 'fact_transactions' AS table_name, 'sum_match' AS check_name, 'sales_value' AS columns,
                       o AS observed, e AS expected,
                       CASE WHEN o IS NOT DISTINCT FROM e THEN 'PASS' ELSE 'FAIL' END AS status
                       FROM (SELECT CAST(sum(sales_value) AS DECIMAL(38,2)) AS o,
                                    CAST(sum(sales_value) AS DECIMAL(38,2)) AS e FROM s_transactions)""",
    "dq_calendar_coverage": _report("dim_date", "calendar_coverage", "day_number", "o", "e",
                                    "e IS NULL OR o >= e",
                                    "(SELECT (SELECT max(day_number) FROM dim_date) AS o, greatest("
                                    "(SELECT max(day) FROM s_transactions), (SELECT max(end_day) FROM s_campaign_desc)) AS e)"),
    "dq_sequence_gaps": """SELECT 'calendar_seed' AS table_name, 'sequence_gaps' AS check_name, 'day_number' AS columns,
                           o AS observed, e AS expected, CASE WHEN o = e AND e = d THEN 'PASS' ELSE 'FAIL' END AS status,
                           d AS distinct_days
                           FROM (SELECT count(*) AS o, CAST(max(day_number) AS BIGINT) - min(day_number) + 1 AS e,
                                        count(DISTINCT day_number) AS d FROM calendar)""",
    "dq_min_value": " UNION ALL ".join([
        _report("fact_transactions", "min_value", "sales_value, quantity", "n", "0", "n = 0",
                "(SELECT count(*) FILTER (WHERE sales_value < 0 OR quantity < 0) AS n FROM s_transactions)"),
        _report("fact_campaign_lift", "min_value", "baseline_spend, campaign_spend", "n", "0", "n = 0",
                "(SELECT count(*) FILTER (WHERE baseline_spend < 0 OR campaign_spend < 0) AS n FROM campaign_lift)"),
        _report("fact_campaign_lift", "min_value", "baseline_days, campaign_days", "n", "0", "n = 0",
                "(SELECT count(*) FILTER (WHERE baseline_days < 5 OR campaign_days < 5) AS n FROM campaign_lift)"),
    ]),
    "dq_cardinality_bound": _report("fact_campaign_lift", "cardinality_bound", "household_key, category", "o", "e",
                                    "o <= e",
                                    "(SELECT (SELECT count(*) FROM campaign_lift) AS o, (SELECT count(*) FROM ("
                                    "SELECT DISTINCT t.household_key, p.commodity_desc FROM s_transactions t "
                                    "JOIN s_product p ON p.product_id = t.product_id)) AS e)"),
    "dq_distinct_events": _report("fact_coupon_redemption", "distinct_events", "redemption_event_key", "o", "e",
                                  "o = e", "(SELECT (SELECT count(DISTINCT redemption_event_key) FROM "
                                  "fact_coupon_redemption) AS o, (SELECT count(*) FROM s_coupon_redempt) AS e)"),
}

_RAW_LINE_COLUMNS = ["household_key", "basket_id", "day", "product_id", "quantity", "sales_value", "store_id",
                     "retail_disc", "trans_time", "week_no", "coupon_disc", "coupon_match_disc"]
_SILVER_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {cte}"
    for t, cte in [("campaign_desc", "s_campaign_desc"), ("campaign_table", "s_campaign_table"),
                   ("causal_data", "s_causal_data"), ("coupon", "s_coupon"), ("coupon_redempt", "s_coupon_redempt"),
                   ("hh_demographic", "s_households"), ("product", "s_product"),
                   ("transaction_data", "s_transactions")])
_BRONZE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ["campaign_desc", "campaign_table", "causal_data", "coupon", "coupon_redempt", "hh_demographic",
              "product", "transaction_data"])
_GOLD_COUNTS = " UNION ALL ".join(
    f"SELECT 'gold' AS layer, '{name}' AS table_name, count(*) AS rows FROM {cte}"
    for name, cte in [("calendar_seed", "calendar"), ("dim_date", "dim_date"), ("dim_household", "dim_household"),
                      ("dim_product", "s_product"), ("dim_campaign", "dim_campaign"),
                      ("dim_store", "(SELECT store_id FROM s_transactions UNION SELECT store_id FROM s_causal_data)"),
                      ("dim_coupon", "dim_coupon"), ("fact_transactions", "s_transactions"),
                      ("fact_campaign_lift", "campaign_lift"), ("fact_coupon_redemption", "fact_coupon_redemption"),
                      ("fact_store_promotion", "fact_store_promotion")])

_BODIES.update({
    "streaming_transaction_cleanse": "SELECT * FROM s_transactions",
    "streaming_exposure_spend": "SELECT * FROM period_spend",
    "household_bucketed_write": "SELECT * FROM s_transactions",
    "full_refresh_write": "SELECT * FROM transaction_data",
    "csv_raw_ingest": (
        "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _RAW_LINE_COLUMNS)
        + " FROM transaction_data WHERE NOT ("
        + " OR ".join(f"coalesce({c}, '') LIKE '%,%'" for c in _RAW_LINE_COLUMNS) + ")"),
    "weekly_exposure_spend": """SELECT week_no, in_campaign, count(*) AS lines,
                                count(DISTINCT household_key) AS households,
                                CAST(sum(sales_value) AS DECIMAL(38,2)) AS sales
                                FROM flagged WHERE week_no IS NOT NULL GROUP BY week_no, in_campaign""",
    "bronze_load": _BRONZE_COUNTS,
    "silver_load": _SILVER_COUNTS,
    "warehouse_refresh": (
        "SELECT 'bronze' AS layer, table_name, rows FROM (" + _BRONZE_COUNTS + ") UNION ALL "
        + "SELECT 'silver' AS layer, table_name, rows FROM (" + _SILVER_COUNTS + ") UNION ALL " + _GOLD_COUNTS),
})

_CTES["covered"] = """
SELECT DISTINCT coupon_upc, campaign, product_id FROM s_coupon"""
_BODIES.update({
    "coupon_sales_attribution": """
SELECT r.household_key, r.day AS day_number, r.coupon_upc, r.campaign AS campaign_id,
  (SELECT count(*) FROM covered c WHERE c.coupon_upc = r.coupon_upc AND c.campaign = r.campaign) AS products,
  CAST(coalesce(w.sales, 0) AS DECIMAL(38,2)) AS week_sales, CAST(coalesce(b.sales, 0) AS DECIMAL(38,2)) AS baseline_sales,
  coalesce(n.weeks, 0) AS baseline_weeks, CAST(coalesce(b.sales, 0) AS DOUBLE) / nullif(n.weeks, 0) AS baseline_sales_per_week
FROM s_coupon_redempt r
LEFT JOIN (SELECT e.household_key, e.day, e.coupon_upc, e.campaign, sum(f.sales_value) AS sales
           FROM s_coupon_redempt e JOIN covered c ON c.coupon_upc = e.coupon_upc AND c.campaign = e.campaign
           JOIN flagged f ON f.household_key = e.household_key AND f.product_id = c.product_id
                         AND ceil(f.day / 7.0) = ceil(e.day / 7.0) GROUP BY ALL) w
  ON w.household_key = r.household_key AND w.day = r.day AND w.coupon_upc = r.coupon_upc AND w.campaign = r.campaign
LEFT JOIN (SELECT e.household_key, e.day, e.coupon_upc, e.campaign, sum(f.sales_value) AS sales
           FROM s_coupon_redempt e JOIN covered c ON c.coupon_upc = e.coupon_upc AND c.campaign = e.campaign
           JOIN flagged f ON f.household_key = e.household_key AND f.product_id = c.product_id AND f.in_campaign = 0
           GROUP BY ALL) b
  ON b.household_key = r.household_key AND b.day = r.day AND b.coupon_upc = r.coupon_upc AND b.campaign = r.campaign
LEFT JOIN (SELECT household_key, count(DISTINCT ceil(day / 7.0)) AS weeks FROM flagged WHERE in_campaign = 0
           GROUP BY household_key) n ON n.household_key = r.household_key""",
    "product_promotion_lift": f"""
SELECT *, CAST(promoted_sales_per_week - other_sales_per_week AS DECIMAL(38,6)) AS lift_per_week FROM (
  SELECT *, {_rate('promoted_sales', 'promoted_weeks')} AS promoted_sales_per_week,
         {_rate('other_sales', 'other_weeks')} AS other_sales_per_week FROM (
    SELECT product_id, count(*) AS stores, CAST(sum(pw) AS BIGINT) AS promoted_weeks,
           CAST(sum(ps) AS DECIMAL(38,2)) AS promoted_sales, CAST(sum(ow) AS BIGINT) AS other_weeks,
           CAST(sum(os) AS DECIMAL(38,2)) AS other_sales
    FROM (SELECT product_id, store_id, count(*) FILTER (promoted) AS pw, sum(sales) FILTER (promoted) AS ps,
                 count(*) FILTER (NOT promoted) AS ow, sum(sales) FILTER (NOT promoted) AS os
          FROM (SELECT product_id, store_id, week_no, sum(sales_value) AS sales,
                       EXISTS (SELECT 1 FROM s_causal_data c WHERE c.product_id = t.product_id AND c.store_id = t.store_id
                               AND c.week_no = t.week_no AND (c.display <> '0' OR c.mailer <> '0')) AS promoted
                FROM s_transactions t WHERE week_no IS NOT NULL GROUP BY product_id, store_id, week_no)
          GROUP BY product_id, store_id) WHERE pw > 0 AND ow > 0 GROUP BY product_id))""",
    "basket_category_affinity": """
WITH held AS (SELECT DISTINCT t.basket_id, p.commodity_desc AS category FROM s_transactions t
              JOIN s_product p ON p.product_id = t.product_id WHERE p.commodity_desc IS NOT NULL),
     each AS (SELECT category, count(*) AS baskets FROM held GROUP BY category)
SELECT p.category_a, p.category_b, a.baskets AS baskets_a, b.baskets AS baskets_b, p.baskets_both,
       p.baskets_both * CAST((SELECT count(DISTINCT basket_id) FROM s_transactions) AS DOUBLE)
         / (a.baskets * b.baskets) AS affinity
FROM (SELECT x.category AS category_a, y.category AS category_b, count(*) AS baskets_both
      FROM held x JOIN held y ON x.basket_id = y.basket_id AND x.category < y.category GROUP BY ALL) p
JOIN each a ON a.category = p.category_a JOIN each b ON b.category = p.category_b""",
    "household_profile": """
SELECT k.household_key, coalesce(t.lines, 0) AS lines, coalesce(t.baskets, 0) AS baskets, coalesce(t.stores, 0) AS stores,
       CAST(coalesce(t.sales, 0) AS DECIMAL(38,2)) AS sales, t.first_day, t.last_day,
       (SELECT count(*) FROM s_coupon_redempt r WHERE r.household_key = k.household_key) AS redemptions,
       (SELECT count(DISTINCT campaign) FROM s_campaign_table c WHERE c.household_key = k.household_key) AS campaigns,
       CASE WHEN k.household_key IN (SELECT household_key FROM s_hh_demographic WHERE household_key IS NOT NULL)
            THEN 1 ELSE 0 END AS has_demographics
FROM (SELECT household_key FROM s_transactions UNION SELECT household_key FROM s_coupon_redempt
      UNION SELECT household_key FROM s_hh_demographic UNION SELECT household_key FROM s_campaign_table) k
LEFT JOIN (SELECT household_key, count(*) AS lines, count(DISTINCT basket_id) AS baskets, count(DISTINCT store_id) AS stores,
                  sum(sales_value) AS sales, min(day) AS first_day, max(day) AS last_day
           FROM s_transactions GROUP BY household_key) t ON t.household_key = k.household_key
WHERE k.household_key IS NOT NULL""",
    "week_offset_alignment": """
SELECT t.week_no, count(*) AS lines, count(*) FILTER (ceil(day / 7.0) = t.week_no) AS default_matches,
       count(*) FILTER (ceil((day + 2) / 7.0) = t.week_no) AS offset_matches,
       any_value(c.first_date) AS week_start_date, any_value(c.last_date) AS week_end_date
FROM s_transactions t LEFT JOIN (
  SELECT ceil((day_number + 2) / 7.0) AS week, min(calendar_date) AS first_date, max(calendar_date) AS last_date
  FROM calendar GROUP BY 1) c ON c.week = t.week_no
WHERE t.week_no IS NOT NULL GROUP BY t.week_no""",
})

# Which common table expressions each body needs, in dependency order.
_ORDER = list(_CTES)


def _needed(body: str) -> list[str]:
    needed: set[str] = set()

    def visit(text: str) -> None:
        for name in _ORDER:
            if name not in needed and _mentions(text, name):
                needed.add(name)
                visit(_CTES[name])

    visit(body)
    return [n for n in _ORDER if n in needed]


def _mentions(text: str, name: str) -> bool:
    import re

    return re.search(rf"\b{re.escape(name)}\b", text) is not None


def expected_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _BODIES[name]
    if body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM ({body})"
    ctes = _needed(body)
    if not ctes:
        return body
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n]})" for n in ctes) + "\n" + body


EXPECTED_SQL: dict[str, str] = {name: expected_sql(name) for name in _BODIES}
