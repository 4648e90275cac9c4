"""Reference statements in DuckDB SQL, used by the tests to check the Spark queries.

They run over the raw tables registered as views under their own names and
state the same results independently of the Spark code.  Shared steps are
CTE fragments; rounding half to even at four places is
``round_even(x * 10000, 0) / 10000`` and exact sums go through decimals.
"""

# Number-text rule: a finite decimal, after trimming white space.
_PARSE = (
    "CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END"
)

_R4 = "round_even(({x}) * 10000, 0) / 10000"

# Quote lines after the per-folder file choice (primary file wins).
CHOSEN_QUOTES = f"""
chosen AS (
  SELECT q.*, {_PARSE} AS price_value
  FROM price_quotes q
  WHERE regexp_extract(source_file, '[^/]*$', 0) = 'product_price.csv'
     OR (regexp_extract(source_file, '[^/]*$', 0) = 'daily_prices.csv'
         AND regexp_extract(source_file, '^(.*)/[^/]*$', 1) NOT IN (
           SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) FROM price_quotes
           WHERE regexp_extract(source_file, '[^/]*$', 0) = 'product_price.csv'))
)"""

CATEGORY_PATHS = """
nodes AS (
  SELECT category_id, name, hierarchy, weight,
         CASE WHEN regexp_matches(trim(parent), '^[0-9]+(\\.0+)?$')
              THEN CAST(regexp_extract(trim(parent), '^([0-9]+)', 1) AS BIGINT) END AS parent_id
  FROM categories
),
paths AS (
  SELECT c3.category_id AS category_id_l3, c2.category_id AS category_id_l2, c2.name AS category_name_l2,
         c2.weight AS category_l2_weight, c1.category_id AS category_id_l1, c1.name AS category_l1,
         c1.weight AS category_l1_weight
  FROM nodes c3
  JOIN nodes c2 ON c3.parent_id = c2.category_id AND c2.hierarchy = 2
  JOIN nodes c1 ON c2.parent_id = c1.category_id AND c1.hierarchy = 1
  WHERE c3.hierarchy = 3
)"""

DETAIL = f"""
{CHOSEN_QUOTES},
{CATEGORY_PATHS},
firsts AS (
  SELECT product_id, dt, arg_min(struct_pack(p := price_value, c := category_id),
                                 struct_pack(f := source_file, l := line_no)) AS first
  FROM chosen WHERE product_id IS NOT NULL AND price_value > 0
  GROUP BY product_id, dt
),
detail AS (
  SELECT f.dt, f.product_id, p.name AS product_name, f.first.c AS quote_category_id, f.first.p AS price,
         p.price AS base_price, coalesce(p.weight, 0.0) AS weight,
         x.category_id_l3, x.category_id_l2, x.category_name_l2, x.category_id_l1, x.category_l1
  FROM firsts f JOIN products p ON p.product_id = f.product_id AND p.price > 0
  JOIN paths x ON x.category_id_l3 = p.category_id
)"""

SKU = f"""{DETAIL},
sku AS (
  SELECT 'SKU' AS index_type, CAST(product_id AS VARCHAR) AS target_id, product_name AS target_name, dt, price,
         base_price, {_R4.format(x='price / base_price * 100')} AS price_index, weight AS index_weight,
         quote_category_id AS category_id, category_id_l2, category_id_l1, category_l1, product_id
  FROM detail
)"""


def _wmean(num: str, den: str) -> str:
    d = f"CAST(CAST({den} AS VARCHAR) AS DOUBLE)"
    n = f"CAST(CAST({num} AS VARCHAR) AS DOUBLE)"
    return f"CASE WHEN {d} <> 0 THEN {_R4.format(x=f'{n} / {d}')} END"


_IW = "CAST(price_index AS DECIMAL(18,4)) * CAST(index_weight AS DECIMAL(16,8))"
_W = "CAST(index_weight AS DECIMAL(16,8))"

LEVELS = f"""{SKU},
l2 AS (
  SELECT 'CATEGORY' AS index_type, CAST(s.category_id_l2 AS VARCHAR) AS target_id, n.name AS target_name, s.dt,
         {_wmean(f'sum({_IW})', f'sum({_W})')} AS price_index, count(*) AS product_count,
         n.weight AS index_weight, any_value(s.category_id_l1) AS category_id_l1, any_value(s.category_l1) AS category_l1
  FROM sku s JOIN nodes n ON n.category_id = s.category_id_l2
  GROUP BY s.dt, s.category_id_l2, n.name, n.weight
),
l1 AS (
  SELECT 'CATEGORY_L1' AS index_type, CAST(category_id_l1 AS VARCHAR) AS target_id, any_value(category_l1) AS target_name,
         dt, {_wmean(f'sum({_IW})', f'sum({_W})')} AS price_index, count(*) AS product_count,
         CAST(CAST(sum({_W}) AS VARCHAR) AS DOUBLE) AS index_weight
  FROM sku GROUP BY dt, category_id_l1
),
overall AS (
  SELECT 'OVERALL' AS index_type, 'OVERALL' AS target_id, '全网价格指数' AS target_name, l2.dt,
         {_wmean('sum(CAST(l2.price_index AS DECIMAL(18,4)) * CAST(CAST(n1.weight AS DECIMAL(16,8)) * CAST(l2.index_weight AS DECIMAL(16,8)) AS DECIMAL(20,8))) FILTER (WHERE l2.price_index IS NOT NULL)',
                 'sum(CAST(CAST(n1.weight AS DECIMAL(16,8)) * CAST(l2.index_weight AS DECIMAL(16,8)) AS DECIMAL(20,8))) FILTER (WHERE l2.price_index IS NOT NULL)')} AS price_index,
         1.0 AS index_weight
  FROM l2 LEFT JOIN nodes n2 ON n2.category_id = CAST(l2.target_id AS BIGINT)
  LEFT JOIN nodes n1 ON n1.category_id = n2.parent_id AND n1.hierarchy = 1
  GROUP BY l2.dt
),
fisher AS (
  SELECT 'FISHER' AS index_type, 'OVERALL' AS target_id, '全网费雪指数' AS target_name, dt,
         CASE WHEN b <> 0 THEN {_R4.format(x='sqrt((c / b) * (c / b)) * 100')} END AS price_index, 1.0 AS index_weight
  FROM (SELECT dt,
               CAST(CAST(sum(CAST(weight AS DECIMAL(16,8)) * CAST(price AS DECIMAL(18,6))) AS VARCHAR) AS DOUBLE) AS c,
               CAST(CAST(sum(CAST(weight AS DECIMAL(16,8)) * CAST(base_price AS DECIMAL(18,6))) AS VARCHAR) AS DOUBLE) AS b
        FROM detail GROUP BY dt)
)"""

INDEX_TABLE = f"""{LEVELS},
stacked AS (
  SELECT index_type, target_id, target_name, dt, price, base_price, price_index, index_weight,
         CAST(NULL AS BIGINT) AS product_count, category_id, category_id_l2, category_id_l1, category_l1 FROM sku
  UNION ALL SELECT index_type, target_id, target_name, dt, NULL, NULL, price_index, index_weight, product_count,
         NULL, NULL, category_id_l1, category_l1 FROM l2
  UNION ALL SELECT index_type, target_id, target_name, dt, NULL, NULL, price_index, index_weight, product_count,
         NULL, NULL, NULL, NULL FROM l1
  UNION ALL SELECT index_type, target_id, target_name, dt, NULL, NULL, price_index, index_weight, NULL,
         NULL, NULL, NULL, NULL FROM overall
  UNION ALL SELECT index_type, target_id, target_name, dt, NULL, NULL, price_index, index_weight, NULL,
         NULL, NULL, NULL, NULL FROM fisher
),
idx AS (
  SELECT *, CASE WHEN prev <> 0 AND price_index IS NOT NULL
                 THEN {_R4.format(x='(price_index - prev) / prev * 100')} END AS mom_change_rate
  FROM (SELECT *, lag(price_index) OVER (PARTITION BY index_type, target_id ORDER BY dt) AS prev FROM stacked)
)"""

_IDX_COLS = (
    "index_type, target_id, target_name, dt, price, base_price, price_index, index_weight, product_count, "
    "category_id, category_id_l2, category_id_l1, category_l1, mom_change_rate"
)

ORACLE_SQL = {
    "price_detail": f"WITH {DETAIL} SELECT * FROM detail",
    "sku_index": f"WITH {SKU} SELECT * EXCLUDE (product_id) FROM sku",
    "category_l2_index": f"WITH {LEVELS} SELECT * FROM l2",
    "category_l1_index": f"WITH {LEVELS} SELECT * FROM l1",
    "overall_index": f"WITH {LEVELS} SELECT * FROM overall",
    "fisher_index": f"WITH {LEVELS} SELECT * FROM fisher",
    "full_index_build": f"WITH {INDEX_TABLE} SELECT {_IDX_COLS} FROM idx",
    "overall_trend": f"""WITH {INDEX_TABLE}
        SELECT dt, max(CASE WHEN index_type = 'OVERALL' THEN price_index END) AS overall_index,
               coalesce(max(CASE WHEN index_type = 'OVERALL' THEN mom_change_rate END), 0.0) AS overall_change,
               max(CASE WHEN index_type = 'FISHER' THEN price_index END) AS fisher_index
        FROM idx WHERE index_type IN ('OVERALL', 'FISHER') GROUP BY dt ORDER BY dt DESC LIMIT 30""",
    "latest_date": f"WITH {INDEX_TABLE} SELECT max(dt) AS latest_dt FROM idx HAVING max(dt) IS NOT NULL",
    "daily_price_profile": f"""
        SELECT dt, count(*) AS raw_rows,
               CASE WHEN count(v) > 0 THEN round_even(CAST(CAST(sum(CAST(v AS DECIMAL(18,6))) AS VARCHAR) AS DOUBLE)
                    / count(v) * 100, 0) / 100 END AS avg_price
        FROM (SELECT dt, {_PARSE} AS v FROM price_quotes) GROUP BY dt""",
    "coerce_price": f"""
        SELECT DISTINCT source_file, line_no, price AS price_text, {_PARSE} AS price_value FROM price_quotes""",
}

_CHOSEN_ONLY = f"WITH {CHOSEN_QUOTES}"

ORACLE_SQL.update({
    "rejected_quotes": f"""{_CHOSEN_ONLY}
        SELECT DISTINCT source_file, line_no, dt, product_id, category_id, name AS product_name, price,
               CASE WHEN product_id IS NULL OR price_value IS NULL THEN '缺失字段' ELSE '异常价格(<=0)' END AS anomaly_type
        FROM chosen WHERE product_id IS NULL OR price_value IS NULL OR price_value <= 0""",
    "scan_date_range": f"""{_CHOSEN_ONLY}
        SELECT DISTINCT dt, source_file, line_no, product_id, category_id, name, price, change_date
        FROM chosen WHERE dt BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'""",
    "quote_retention": """
        SELECT dt, source_file, line_no, product_id, category_id, name, price, change_date, loaded_at
        FROM price_quotes WHERE dt + INTERVAL 12 MONTH > DATE '2026-03-01'""",
    "flatten_hierarchy": f"""WITH {CATEGORY_PATHS}
        SELECT p.product_id, x.category_id_l3, n3.name AS category_name_l3, x.category_id_l2, x.category_name_l2,
               x.category_id_l1, x.category_l1, x.category_l2_weight, x.category_l1_weight
        FROM products p JOIN paths x ON x.category_id_l3 = p.category_id
        JOIN nodes n3 ON n3.category_id = x.category_id_l3""",
    "price_change": f"""WITH {SKU}
        SELECT product_id, dt, price, prev AS prev_price,
               CASE WHEN prev <> 0 THEN {_R4.format(x='(price - prev) / prev * 100')} END AS change_rate
        FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt) AS prev FROM sku)""",
    "top_gainers": f"""WITH {INDEX_TABLE}
        SELECT CAST(row_number() OVER (ORDER BY mom_change_rate DESC, target_id) AS INTEGER) AS rank,
               target_id, target_name, price, price_index, mom_change_rate
        FROM idx
        WHERE index_type = 'SKU' AND mom_change_rate IS NOT NULL
          AND dt = (SELECT max(dt) FROM idx WHERE index_type = 'SKU')
        ORDER BY rank LIMIT 10""",
    "change_date_detail": f"""
        WITH dated AS (
          SELECT *, {_PARSE} AS price_value, coalesce(
                   CASE WHEN regexp_matches(trim(change_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(trim(change_date) AS DATE) END,
                   CASE WHEN regexp_matches(trim(change_date), '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$')
                        THEN TRY_CAST(replace(trim(change_date), '/', '-') AS DATE) END) AS quote_day
          FROM price_quotes)
        SELECT product_id, quote_day, first.p AS price, first.c AS category_id, first.f AS source_file, first.l AS line_no
        FROM (SELECT product_id, quote_day, min(struct_pack(f := source_file, l := line_no, p := price_value, c := category_id)) AS first
              FROM dated WHERE quote_day IS NOT NULL AND product_id IS NOT NULL AND price_value > 0 GROUP BY product_id, quote_day)""",
    "price_detail_all_quotes": f"""
        WITH {CHOSEN_QUOTES}, {CATEGORY_PATHS}
        SELECT DISTINCT source_file, line_no, dt, q.product_id, p.name AS product_name, q.category_id, price_value AS price, p.price AS base_price,
               coalesce(p.weight, 0.0) AS weight, l2.category_id AS category_id_l2, l1.category_id AS category_id_l1
        FROM chosen q JOIN products p ON p.product_id = q.product_id AND p.price > 0
        JOIN nodes l2 ON l2.category_id = q.category_id // 100 * 100 AND l2.hierarchy = 2
        JOIN nodes l1 ON l1.category_id = l2.parent_id AND l1.hierarchy = 1
        WHERE price_value > 0""",
    "validate_columns": " UNION ALL ".join([
        *(f"SELECT 'present:{c}' AS check, 0 AS bad, TRUE AS passed" for c in ("product_id", "category_id", "name", "price", "change_date")),
        f"SELECT 'numeric:price', count(*), count(*) = 0 FROM (SELECT price, {_PARSE} AS v FROM price_quotes) WHERE price IS NOT NULL AND v IS NULL"]),
})
