"""Reference statements for the queries over a stored build, in DuckDB SQL; the tests compare each query with its own.

They read the build's tables ``idx`` (index table), ``an`` (anomalies) and
``detail``, and the raw dimensions and requests.  ``HIERARCHY_SQL`` reads raw
tables only.
"""

_NEWEST_SKU = "(SELECT max(dt) FROM idx WHERE index_type = 'SKU')"
_R2 = "round_even(({x}) * 100, 0) / 100"
_R4 = "round_even(({x}) * 10000, 0) / 10000"
_ITEM = "struct_pack(target_name := target_name, price_index := price_index, {c} := {v})"


def _ranked(columns: str, order: str, where: str, n: int | None = None) -> str:
    limit = f" ORDER BY rank LIMIT {n}" if n else ""
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {columns} FROM idx WHERE {where}{limit}"


def _newest_skus(order: str, n: int, where: str = "TRUE", more: str = "") -> str:
    return _ranked(f"target_id, target_name, price, price_index, mom_change_rate{more}", order,
                   f"index_type = 'SKU' AND dt = {_NEWEST_SKU} AND {where}", n)


def _headline(dt: str) -> str:
    def of(kind: str, column: str) -> str:
        return f"coalesce((SELECT {column} FROM idx WHERE index_type = '{kind}' AND dt = {dt}), 0)"

    return (f"{of('OVERALL', 'price_index')} AS overall_index, {of('OVERALL', 'mom_change_rate')} AS overall_change, "
            f"{of('FISHER', 'price_index')} AS fisher_index")


def _count(kind: str, dt: str) -> str:
    return f"(SELECT count(DISTINCT target_id) FROM idx WHERE index_type = '{kind}' AND dt = {dt})"


def _listed(kind: str, dt: str, order: str, n: int, change: str = "mom_change_rate", value: str = "mom_change_rate", where: str = "TRUE") -> str:
    item = _ITEM.format(c=change, v=value)
    return (f"coalesce((SELECT list(item ORDER BY r) FROM (SELECT {item} AS item, row_number() OVER (ORDER BY {order}, target_id) AS r "
            f"FROM idx WHERE index_type = '{kind}' AND dt = {dt} AND {where}) WHERE r <= {n}), [])")


def _bins(edges: list[str], rows: str) -> str:
    bounds = ", ".join(f"({n}, {lo}::DOUBLE, {hi}::DOUBLE, '{lo}~{hi}%')" for n, (lo, hi) in enumerate(zip(edges, edges[1:]), 1))
    return (f"SELECT bin, label, (SELECT count(*) FROM {rows} WHERE v >= lo AND v < hi) AS count, "
            f"(SELECT count(*) FROM {rows}) AS total FROM (VALUES {bounds}) AS b(bin, lo, hi, label)")


_CHANGES = f"(SELECT mom_change_rate AS v FROM idx WHERE index_type = 'SKU' AND dt = {_NEWEST_SKU} AND mom_change_rate IS NOT NULL)"
_VOLATILE = _CHANGES[:-1] + " ORDER BY abs(mom_change_rate) DESC, target_id LIMIT 50)"
_BASE = "dt, target_id AS product_id, target_name AS product_name, category_l1, price AS current_price"
_LATEST = "(SELECT max(dt) FROM idx)"

_DAILY_REPORT = f"""
    SELECT dt AS date, {_headline('d.dt').replace('overall_change', 'overall_mom_change')},
           (SELECT count(*) FROM products) AS product_count, (SELECT count(*) FROM categories) AS category_count,
           (SELECT count(*) FROM an WHERE an.dt = d.dt) AS anomaly_count,
           {_listed('CATEGORY_L1', 'd.dt', 'price_index DESC NULLS LAST', 5)} AS top_gain_categories,
           {_listed('CATEGORY_L1', 'd.dt', 'price_index ASC NULLS LAST', 5)} AS top_loss_categories,
           CASE WHEN EXISTS (FROM idx WHERE index_type = 'SKU' AND idx.dt = d.dt AND mom_change_rate IS NOT NULL)
                THEN {_listed('SKU', 'd.dt', 'abs(mom_change_rate) DESC', 10, where='mom_change_rate IS NOT NULL')}
                ELSE {_listed('SKU', 'd.dt', 'TRUE', 10)} END AS top_volatile_skus
    FROM (SELECT DISTINCT dt FROM idx) d"""

_CATEGORY_TREND = """
    SELECT {tag}index_type, target_id, dt, price_index, coalesce(mom_change_rate, 0) AS change
    FROM (SELECT {tag}i.*, row_number() OVER (PARTITION BY {part}i.index_type, i.target_id ORDER BY dt DESC) AS n, days
          FROM ({asked}) JOIN LATERAL (
            SELECT index_type AS t, target_id AS id, row_number() OVER (ORDER BY CASE
                     WHEN index_type = 'CATEGORY_L1' AND target_id = key THEN 1 WHEN index_type = 'CATEGORY' AND target_id = key THEN 2
                     WHEN index_type = 'CATEGORY_L1' AND target_name = key THEN 3 ELSE 4 END) AS p
            FROM idx WHERE index_type IN ('CATEGORY_L1', 'CATEGORY') AND (target_id = key OR target_name = key)) s ON p = 1
          JOIN idx i ON i.index_type = s.t AND i.target_id = s.id)
    WHERE n <= days"""

INDEX_QUERY_SQL = {
    "anomaly_jump": f"""
        SELECT {_BASE}, prev AS prev_price, base_price, change_rate, '价格突变' AS anomaly_type,
               '日环比' || printf('%+.2f', change_rate) || '%' AS anomaly_desc
        FROM (SELECT *, CASE WHEN prev <> 0 THEN {_R4.format(x='(price - prev) / prev * 100')} END AS change_rate
              FROM (SELECT *, lag(price) OVER (PARTITION BY target_id ORDER BY dt) AS prev FROM idx WHERE index_type = 'SKU'))
        WHERE abs(change_rate) > 20""",
    "anomaly_zscore": f"""
        SELECT {_BASE}, base_price, a AS hist_avg, s AS hist_std, (price - a) / (s + 0.001) AS z_score, '价格偏离' AS anomaly_type,
               '偏离均值' || printf('%+.1f', (price - a) / (s + 0.001)) || 'σ (均值:' || printf('%.2f', a) || ')' AS anomaly_desc
        FROM (SELECT *, avg(price) OVER w AS a, coalesce(stddev_samp(price) OVER w, 0) AS s, count(*) OVER w AS n
              FROM idx WHERE index_type = 'SKU' WINDOW w AS (PARTITION BY target_id))
        WHERE abs((price - a) / (s + 0.001)) > 3 AND s > 0 AND n >= 7""",
    "anomaly_range": f"""
        SELECT {_BASE}, base_price, price / base_price AS price_ratio, '价格超限' AS anomaly_type, '价格为基础价的' || CASE
                 WHEN price / base_price > 1 THEN printf('%.1f', price / base_price) || '倍' ELSE printf('%.1f', price / base_price * 100) || '%' END AS anomaly_desc
        FROM idx WHERE index_type = 'SKU' AND (price / base_price < 0.01 OR price / base_price > 10)""",
    "anomaly_nonpositive": f"SELECT {_BASE}, base_price, '价格异常' AS anomaly_type, '价格为零或负数' AS anomaly_desc FROM idx WHERE index_type = 'SKU' AND price <= 0",
    "anomaly_summary": """
        SELECT 'total' AS scope, NULL AS key, count(*) AS value FROM an
        UNION ALL SELECT 'type', anomaly_type, count(*) FROM an GROUP BY anomaly_type
        UNION ALL SELECT 'category_l1', category_l1, count(*) FROM an WHERE category_l1 IS NOT NULL GROUP BY category_l1
        UNION ALL SELECT 'days', NULL, count(DISTINCT dt) FROM an""",
    "anomaly_top_products": """
        SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank, product_id, max(product_name) AS product_name, count(*) AS anomalies
        FROM an GROUP BY product_id ORDER BY rank LIMIT 10""",
    "anomaly_type_counts": """
        SELECT coalesce(anomaly_type, 'total') AS anomaly_type, count(*) AS count FROM an WHERE dt = (SELECT max(dt) FROM an) GROUP BY ROLLUP (anomaly_type)""",
    "anomaly_filter_counts": """
        SELECT dt, coalesce(anomaly_type, 'all') AS anomaly_type, count(*) AS count FROM an GROUP BY CUBE (dt, anomaly_type)""",
    "anomaly_page": """
        SELECT position, total, dt, product_id, product_name, category_l1, anomaly_type, current_price, change_rate, anomaly_desc
        FROM (SELECT *, count(*) OVER () AS total,
                     row_number() OVER (ORDER BY dt DESC, abs(change_rate) DESC NULLS LAST, product_id, anomaly_type) AS position FROM an)
        WHERE position BETWEEN 21 AND 40""",
    "implied_previous_price": f"""
        SELECT dt, product_id, anomaly_type, current_price, change_rate,
               CASE WHEN change_rate <> 0 AND 1 + change_rate / 100 <> 0 THEN {_R2.format(x='current_price / (1 + change_rate / 100)')} END AS implied_prev_price
        FROM an""",
    "jumps_back_to_base": """
        SELECT dt, count(*) AS jumps, count(*) FILTER (current_price = base_price) AS at_base, count(*) FILTER (current_price <> base_price) AS not_at_base
        FROM an WHERE anomaly_type = '价格突变' AND dt = (SELECT max(dt) FROM an WHERE anomaly_type = '价格突变') GROUP BY dt""",
    "latest_date": "SELECT max(dt) AS latest_dt FROM idx",
    "list_dates": "SELECT CAST(row_number() OVER (ORDER BY dt DESC) AS INTEGER) AS rank, dt FROM (SELECT DISTINCT dt FROM idx) ORDER BY rank LIMIT 365",
    "overview": f"""
        SELECT {_LATEST} AS dt, {_headline(_LATEST)},
               coalesce((SELECT mom_change_rate FROM idx WHERE index_type = 'FISHER' AND dt = {_LATEST}), 0) AS fisher_change,
               {_count('SKU', _LATEST)} AS product_count, {_count('CATEGORY', _LATEST)} AS category_count,
               (SELECT count(*) FROM an WHERE dt = {_LATEST}) AS anomaly_count""",
    "trend_calendar_window": """
        SELECT dt, max(price_index) FILTER (index_type = 'OVERALL') AS overall_index,
               coalesce(max(mom_change_rate) FILTER (index_type = 'OVERALL'), 0) AS overall_change, max(price_index) FILTER (index_type = 'FISHER') AS fisher_index
        FROM idx, (SELECT max(dt) AS m FROM idx WHERE index_type = 'OVERALL')
        WHERE index_type IN ('OVERALL', 'FISHER') AND dt BETWEEN m - 30 AND m GROUP BY dt""",
    "category_ranking": _ranked(
        "target_id, target_name, price_index, coalesce(mom_change_rate, 0) AS change, product_count", "price_index DESC NULLS LAST, target_id",
        "index_type = 'CATEGORY_L1' AND dt = (SELECT max(dt) FROM idx WHERE index_type = 'CATEGORY_L1')"),
    "category_trend": _CATEGORY_TREND.format(tag="", part="", asked="SELECT '1010000000' AS key, 30 AS days"),
    "all_category_trends": """
        SELECT target_id, target_name, dt, price_index, coalesce(mom_change_rate, 0) AS change FROM idx
        WHERE index_type = 'CATEGORY_L1' AND dt IN (SELECT DISTINCT dt FROM idx ORDER BY dt DESC LIMIT 365)""",
    "category_movers": f"""
        WITH c AS (SELECT target_id, target_name, price, price_index, coalesce(mom_change_rate, 0) AS change FROM idx
                   WHERE index_type = 'SKU' AND dt = {_NEWEST_SKU} AND CAST(category_id_l1 AS VARCHAR) = '1010000000')
        (FROM c ORDER BY change DESC, target_id LIMIT 10) UNION (FROM c ORDER BY change, target_id LIMIT 10)""",
    "category_top_skus": _newest_skus("abs(mom_change_rate) DESC, target_id", 100, "mom_change_rate IS NOT NULL AND category_id_l1 = 1010000000"),
    "sku_search": _newest_skus("price_index DESC NULLS LAST, target_id", 20, "contains(lower(target_name), '牛奶')", ", category_l1"),
    "sku_trend": """
        SELECT dt, target_name, price, price_index, mom_change_rate, price_index - 100 AS since_base FROM idx
        WHERE index_type = 'SKU' AND target_id = '100000000007' ORDER BY dt DESC LIMIT 30""",
    "top_gainers": _newest_skus("mom_change_rate DESC, target_id", 10, "mom_change_rate IS NOT NULL"),
    "top_losers": _newest_skus("mom_change_rate, target_id", 10, "mom_change_rate IS NOT NULL"),
    "top_volatile": _newest_skus("abs(mom_change_rate) DESC, target_id", 10, "mom_change_rate IS NOT NULL"),
    "change_histogram": f"""
        SELECT bin, label, count, CASE WHEN total > 0 THEN {_R2.format(x='100.0::DOUBLE * count / total')} ELSE 0 END AS percent
        FROM ({_bins('-60 -40 -20 -10 -5 -2 0 2 5 10 20 40 60'.split(), _CHANGES)})""",
    "volatile_histogram": f"SELECT bin, label, count FROM ({_bins('-10 -5 -2 -1 -0.5 0 0.5 1 2 5 10'.split(), _VOLATILE)})",
    "sku_peak_days": """
        WITH named AS (SELECT * FROM idx WHERE index_type = 'SKU' AND target_name = 'Kalomi 纯牛奶 250ml×12' AND mom_change_rate IS NOT NULL),
        kinds AS (SELECT *, 'ever' AS kind, 1 AS n FROM named UNION ALL SELECT *, 'since', 5 FROM named WHERE dt >= DATE '2026-01-01')
        SELECT target_id, kind, CAST(r AS INTEGER) AS rank, dt, price, price_index, mom_change_rate
        FROM (SELECT *, row_number() OVER (PARTITION BY target_id, kind ORDER BY mom_change_rate DESC, dt) AS r FROM kinds) WHERE r <= n""",
    "live_report": f"""
        SELECT {_LATEST} AS dt, {_headline(_LATEST)}, {_count('SKU', _LATEST)} AS product_count, {_count('CATEGORY_L1', _LATEST)} AS category_count,
               (SELECT count(*) FROM an WHERE dt = {_LATEST}) AS anomaly_count,
               {_listed('CATEGORY_L1', _LATEST, 'coalesce(mom_change_rate, 0) DESC', 5, 'change', 'coalesce(mom_change_rate, 0)')} AS top_gain_categories,
               {_listed('CATEGORY_L1', _LATEST, 'coalesce(mom_change_rate, 0)', 5, 'change', 'coalesce(mom_change_rate, 0)')} AS top_loss_categories,
               {_listed('SKU', _LATEST, 'abs(coalesce(mom_change_rate, 0)) DESC', 10, 'change', 'coalesce(mom_change_rate, 0)')} AS top_volatile_skus""",
    "daily_report_observed": f"""
        SELECT o.dt, o.price_index AS overall_index, o.mom_change_rate AS overall_mom_change, f.price_index AS fisher_index,
               {_count('SKU', 'o.dt')} AS product_count, {_count('CATEGORY', 'o.dt')} AS category_count,
               coalesce((SELECT string_agg(to_json(target_name)::VARCHAR, ',' ORDER BY r) FROM (
                 SELECT target_name, row_number() OVER (ORDER BY price_index DESC NULLS LAST, target_id) AS r
                 FROM idx WHERE index_type = 'CATEGORY_L1' AND idx.dt = o.dt) WHERE r <= 5), '') AS top_gain_categories
        FROM idx o JOIN idx f ON f.dt = o.dt AND f.index_type = 'FISHER' WHERE o.index_type = 'OVERALL'""",
    "daily_report": _DAILY_REPORT,
    "report_lookup": f"SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank, * FROM ({_DAILY_REPORT}) ORDER BY rank LIMIT 3",
    "sku_trend_requests_batch": """
        SELECT request_id, dt, price, price_index, price_index - 100 AS since_base
        FROM (SELECT request_id, i.*, coalesce(days, 30) AS days, row_number() OVER (PARTITION BY request_id ORDER BY dt DESC) AS n
              FROM dashboard_requests JOIN idx i ON i.index_type = 'SKU' AND i.target_id = trim(product_key) WHERE route = '/api/sku/trend')
        WHERE n <= days""",
    "category_trend_requests_batch": _CATEGORY_TREND.format(tag="request_id, ", part="request_id, ", asked="""
        SELECT request_id, regexp_replace(trim(category_key), '^([0-9]+)\\.0$', '\\1') AS key, coalesce(days, 30) AS days
        FROM dashboard_requests WHERE route = '/api/category/trend'"""),
    "null_rates": " UNION ALL ".join(f"""
        SELECT '{c}' AS column, CASE WHEN count(*) > 0 THEN {_R2.format(x=f'100.0::DOUBLE * count(*) FILTER ({c} IS NULL) / count(*)')} ELSE 0 END AS null_pct,
               null_pct < 5 AS passed FROM idx WHERE index_type = 'SKU'"""
        for c in ("target_name", "price", "base_price", "price_index", "mom_change_rate", "category_l1")),
    "domain_checks": """
        SELECT *, bad = 0 AS passed FROM (
          SELECT 'price_positive' AS check, count(*) AS bad FROM idx WHERE index_type = 'SKU' AND price <= 0
          UNION ALL SELECT 'index_positive', count(*) FROM idx WHERE price_index <= 0
          UNION ALL SELECT 'two_dates', CAST(count(DISTINCT dt) < 2 AS BIGINT) FROM idx
          UNION ALL SELECT 'change_range', count(*) FROM idx WHERE index_type = 'SKU' AND mom_change_rate NOT BETWEEN -100 AND 200
          UNION ALL SELECT 'anomaly_type', count(*) FROM an WHERE anomaly_type NOT IN ('价格突变', '价格偏离', '价格超限', '价格异常'))""",
    "reconcile_sku_index": """
        SELECT count(*) AS rows, coalesce(max(abs(price_index - price / base_price * 100)), 0) AS max_gap, max_gap <= 0.01 AS passed
        FROM idx WHERE index_type = 'SKU'""",
    "product_coverage": f"""
        SELECT count(*) AS total, count(*) FILTER (seen) AS covered,
               CASE WHEN count(*) > 0 THEN {_R2.format(x='100.0::DOUBLE * count(*) FILTER (seen) / count(*)')} ELSE 0 END AS pct, pct >= 80 AS passed
        FROM (SELECT CAST(product_id AS VARCHAR) IN (SELECT target_id FROM idx WHERE index_type = 'SKU') AS seen FROM products)""",
    "category_coverage": f"""
        SELECT category_id, count(*) AS products, count(*) FILTER (seen) AS covered,
               {_R2.format(x='100.0::DOUBLE * count(*) FILTER (seen) / count(*)')} AS pct, pct >= 80 AS passed
        FROM (SELECT *, CAST(product_id AS VARCHAR) IN (SELECT target_id FROM idx WHERE index_type = 'SKU') AS seen FROM products)
        WHERE category_id IS NOT NULL GROUP BY category_id""",
    "detector_accuracy": f"""
        WITH f AS (SELECT coalesce(abs(mom_change_rate) > 20, FALSE) AS e,
                          target_id IN (SELECT product_id FROM an WHERE anomaly_type = '价格突变' AND dt = {_NEWEST_SKU}) AS r
                   FROM idx WHERE index_type = 'SKU' AND dt = {_NEWEST_SKU}),
        n AS (SELECT count(*) FILTER (e AND r) AS tp, count(*) FILTER (r AND NOT e) AS fp, count(*) FILTER (e AND NOT r) AS fn, count(*) FILTER (NOT e AND NOT r) AS tn FROM f)
        SELECT {_NEWEST_SKU} AS dt, *, {', '.join(
            f"CASE WHEN {d} > 0 THEN {_R2.format(x=f'100.0::DOUBLE * ({t}) / ({d})')} ELSE 0 END AS {c}" for c, t, d in (
                ('accuracy', 'tp + tn', 'tp + fp + fn + tn'), ('precision', 'tp', 'tp + fp'), ('recall', 'tp', 'tp + fn')))},
               accuracy >= 95 AND precision >= 80 AND recall >= 80 AS passed FROM n""",
    "change_statistics": """
        SELECT count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
               100.0::DOUBLE * count(*) FILTER (abs(v) > 50) / count(*) AS extreme_pct, abs(mean) <= 20 AND std <= 50 AND extreme_pct < 20 AS passed
        FROM (SELECT mom_change_rate AS v FROM idx WHERE index_type = 'SKU' AND mom_change_rate IS NOT NULL)""",
    "index_table_profile": """
        SELECT coalesce(index_type, 'ALL') AS index_type, count(*) AS rows, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS days FROM idx GROUP BY ROLLUP (index_type)
        UNION ALL SELECT 'ANOMALY', count(*), min(dt), max(dt), count(DISTINCT dt) FROM an""",
    "daily_detail_profile": f"""
        SELECT dt, category_id_l1, any_value(category_l1) AS category_l1, count(DISTINCT product_id) AS products,
               {_R2.format(x='sum(price::DECIMAL(28,8))::DOUBLE / count(*)')} AS avg_price FROM detail GROUP BY dt, category_id_l1""",
    "daily_sku_profile": f"""
        SELECT dt, count(*) AS sku_rows, {_R2.format(x='sum(price_index::DECIMAL(28,8))::DOUBLE / count(price_index)')} AS avg_index,
               {_R4.format(x='sum(mom_change_rate::DECIMAL(28,8))::DOUBLE / nullif(count(mom_change_rate), 0)')} AS avg_change FROM idx WHERE index_type = 'SKU' GROUP BY dt""",
    "daily_category_profile": f"""
        SELECT dt, CAST(CASE index_type WHEN 'CATEGORY_L1' THEN 1 ELSE 2 END AS INTEGER) AS level, count(DISTINCT target_id) AS categories,
               {_R2.format(x='sum(price_index::DECIMAL(28,8))::DOUBLE / nullif(count(price_index), 0)')} AS avg_index
        FROM idx WHERE index_type IN ('CATEGORY_L1', 'CATEGORY') GROUP BY dt, index_type""",
    "change_vs_previous_day": f"""
        SELECT i.index_type, i.target_id, i.dt, i.price_index,
               CASE WHEN p.price_index <> 0 THEN {_R4.format(x='(i.price_index - p.price_index) / p.price_index * 100')} END AS change_prev_day
        FROM idx i LEFT JOIN idx p ON p.index_type = i.index_type AND p.target_id = i.target_id AND p.dt = i.dt - 1""",
    "product_history_stats": """
        SELECT CAST(target_id AS BIGINT) AS product_id, arg_min(target_name, dt) AS product_name, arg_min(category_l1, dt) AS category_l1, arg_min(base_price, dt) AS base_price,
               avg(price) AS price_mean, coalesce(stddev_samp(price), 0) AS price_std, min(price) AS price_min, max(price) AS price_max, count(*) AS data_days,
               avg(price_index) AS index_mean, stddev_samp(price_index) AS index_std FROM idx WHERE index_type = 'SKU' GROUP BY target_id""",
}

_NODES = """nodes AS (
  SELECT *, CASE WHEN regexp_matches(trim(parent), '^[0-9]+(\\.0+)?$') THEN CAST(regexp_extract(trim(parent), '^([0-9]+)', 1) AS BIGINT) END AS parent_id FROM categories)"""

_LEAF = f"""{_NODES},
leaf AS (
  SELECT dt, s.category_id, l2.name AS target_name, l2.category_id AS category_id_l2, l2.parent_id,
         CASE WHEN sum(w) <> 0 THEN {_R4.format(x='sum(price_index * w) / sum(w)')} END AS price_index, count(*) AS product_count,
         (SELECT weight FROM nodes n WHERE n.category_id = s.category_id) AS leaf_weight, sum(w) AS weight_sum
  FROM (SELECT *, coalesce(index_weight, 0) AS w, category_id // 100 * 100 AS l2id FROM idx WHERE index_type = 'SKU' AND category_id IS NOT NULL) s
  JOIN (SELECT * FROM nodes WHERE hierarchy = 2) l2 ON l2.category_id = l2id
  GROUP BY dt, s.category_id, l2.name, l2.category_id, l2.parent_id)"""


def _over_leaves(weight: str, empty: str) -> str:
    return f"""WITH {_LEAF}
        SELECT dt, CASE WHEN sum(w1 * w2) {empty} END AS price_index
        FROM (SELECT dt, price_index AS i, {weight} AS w2, l1.weight AS w1 FROM leaf JOIN nodes l1 ON l1.category_id = leaf.parent_id AND l1.hierarchy = 1)
        WHERE i IS NOT NULL AND w1 IS NOT NULL AND w2 IS NOT NULL GROUP BY dt"""


_MEAN = _R4.format(x="sum(i * w1 * w2) / sum(w1 * w2)")
INDEX_QUERY_SQL |= {
    "category_leaf_index": f"WITH {_LEAF} SELECT * EXCLUDE (parent_id) FROM leaf",
    "overall_index_leaf_weights": _over_leaves("leaf_weight", f"<> 0 THEN {_MEAN}"),
    "overall_index_sku_weights": _over_leaves("weight_sum", f"> 0 THEN {_MEAN} ELSE 100"),
    "category_l1_from_l2": f"""WITH {_NODES}
        SELECT dt, CAST(category_id_l1 AS VARCHAR) AS target_id, l1.name AS target_name,
               CASE WHEN sum(index_weight) <> 0 THEN {_R4.format(x='sum(price_index * index_weight) / sum(index_weight)')} END AS price_index,
               CAST(sum(product_count) AS BIGINT) AS product_count, l1.weight AS index_weight
        FROM idx LEFT JOIN nodes l1 ON l1.category_id = category_id_l1 AND l1.hierarchy = 1
        WHERE index_type = 'CATEGORY' AND price_index IS NOT NULL AND idx.index_weight IS NOT NULL GROUP BY dt, category_id_l1, l1.name, l1.weight""",
}

#: Queries of the category tree, over raw tables.
HIERARCHY_SQL = {
    "prefix_hierarchy": f"""WITH {_NODES}
        SELECT product_id, p.category_id, l2.category_id AS category_id_l2, l2.name AS category_name_l2, l2.parent_id AS category_id_l1, l1.name AS category_l1
        FROM products p LEFT JOIN nodes l2 ON l2.category_id = p.category_id // 100 * 100 AND l2.hierarchy = 2
        LEFT JOIN nodes l1 ON l1.category_id = l2.parent_id AND l1.hierarchy = 1 WHERE p.category_id IS NOT NULL""",
    "normalize_weights": f"""
        SELECT product_id, category_id, coalesce(weight, 0) AS weight, CASE WHEN s <> 0 THEN {_R4.format(x='coalesce(weight, 0) / s')} END AS weight_share
        FROM (SELECT *, sum(coalesce(weight, 0)) OVER (PARTITION BY category_id) AS s FROM products WHERE category_id IS NOT NULL)""",
    "propagate_weights": f"""WITH {_NODES}
        SELECT c.category_id, c.parent_id, c.weight AS share, p.weight AS parent_weight, c.weight * p.weight AS absolute_weight
        FROM nodes c JOIN nodes p ON p.category_id = c.parent_id AND p.hierarchy = 1 WHERE c.hierarchy = 2""",
    "category_root_paths": f"""WITH RECURSIVE {_NODES},
        up AS (SELECT category_id, parent_id AS next, [category_id] AS path FROM nodes
               UNION ALL SELECT up.category_id, n.parent_id, list_prepend(n.category_id, path) FROM up JOIN nodes n ON n.category_id = up.next
               WHERE NOT list_contains(path, n.category_id))
        SELECT n.category_id, path[1] AS root_id, CAST(len(path) - 1 AS INTEGER) AS depth, path, path IS NULL AS broken
        FROM nodes n LEFT JOIN (FROM up WHERE next IS NULL) r ON r.category_id = n.category_id""",
    "orphan_categories": f"""WITH {_NODES}
        SELECT product_id, p.category_id, CASE WHEN p.category_id IS NULL THEN 'missing' WHEN n.category_id IS NULL THEN 'unknown'
                                               WHEN n.hierarchy <> 3 THEN 'not_leaf' ELSE 'broken' END AS reason
        FROM products p LEFT JOIN nodes n ON n.category_id = p.category_id
        LEFT JOIN nodes l2 ON l2.category_id = n.parent_id AND l2.hierarchy = 2 LEFT JOIN nodes l1 ON l1.category_id = l2.parent_id AND l1.hierarchy = 1
        WHERE n.hierarchy IS DISTINCT FROM 3 OR l1.category_id IS NULL""",
    "dimension_profile": """
        SELECT 'products' AS metric, NULL AS key, count(*) AS value FROM products
        UNION ALL SELECT 'distinct_categories', NULL, count(DISTINCT category_id) FROM products
        UNION ALL SELECT 'id_length', CAST(len(CAST(product_id AS VARCHAR)) AS VARCHAR), count(*) FROM products GROUP BY 2
        UNION ALL SELECT 'level', CAST(hierarchy AS VARCHAR), count(*) FROM categories GROUP BY 2""",
}
