"""Fixed parameters of the index: base date, labels, thresholds and bin edges."""

import datetime as _dt

# Index base date; it only labels the series, the denominator is the catalogue base price.
BASE_DATE = _dt.date(2025, 5, 17)

# Index kinds stacked in the index table.
SKU = "SKU"
CATEGORY = "CATEGORY"
CATEGORY_L1 = "CATEGORY_L1"
OVERALL = "OVERALL"
FISHER = "FISHER"

# Target ids and display names of the two market-wide series.
OVERALL_TARGET_ID = "OVERALL"
OVERALL_NAME = "全网价格指数"
FISHER_NAME = "全网费雪指数"

# Reasons for refusing a quote line.
REASON_MISSING = "缺失字段"
REASON_NONPOSITIVE = "异常价格(<=0)"

# Anomaly type labels, one per rule: jump, deviation, out of range, non-positive.
ANOMALY_JUMP = "价格突变"
ANOMALY_ZSCORE = "价格偏离"
ANOMALY_RANGE = "价格超限"
ANOMALY_NONPOSITIVE = "价格异常"
ANOMALY_TYPES = (ANOMALY_JUMP, ANOMALY_ZSCORE, ANOMALY_RANGE, ANOMALY_NONPOSITIVE)

# Anomaly rule thresholds (all strict inequalities).
JUMP_THRESHOLD_PCT = 20.0
ZSCORE_THRESHOLD = 3.0
ZSCORE_MIN_DAYS = 7
ZSCORE_STD_EPSILON = 0.001
RANGE_LOW_RATIO = 0.01
RANGE_HIGH_RATIO = 10.0

# Delivered price file names: the first is preferred within a folder.
PRIMARY_PRICE_FILE = "product_price.csv"
FALLBACK_PRICE_FILE = "daily_prices.csv"

# Bin edges of the day-over-day change histogram (percent).
CHANGE_HISTOGRAM_EDGES = (-60, -40, -20, -10, -5, -2, 0, 2, 5, 10, 20, 40, 60)
# Bin edges of the histogram over the most volatile products (percent).
VOLATILE_HISTOGRAM_EDGES = ("-10", "-5", "-2", "-1", "-0.5", "0", "0.5", "1", "2", "5", "10")
