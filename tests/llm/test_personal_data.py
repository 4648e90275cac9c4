"""Personal data against plain patterns; every address and number here is made up for the tests."""

import hashlib
import random
import re
import time

from pricelens.llm.personal_data import personal_spans
from pricelens.llm.queries import personal_data_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(int(part.lstrip("0")[:9] or 0) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(int(d) if n % 2 == 0 else sum(map(int, str(2 * int(d)))) for n, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]


def test_plain_kinds_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(6)
    pieces = ["a", ".", "@", "-", "+", "+1", " ", "(", ")", "12", "255", "256", "0", "4111 1111 1111 1111", "4111111111111111", "b.org", "é", "\n", "://", "1.2.3.4",
              "10.0.0.1.9", "+49 30 1234567"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(800)] + [None, "", "+", "@", "1.1.1." + "0" * 5000]
    rows = [(n, text) for n, text in enumerate(texts)] + [(None, texts[0]), (3, texts[4])]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans").write.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for row in personal_data_spans(spark, str(tmp_path)).collect():
        found.setdefault(row.doc_id, []).append(row)
    assert sum(map(len, found.values())) == len(rows)
    for n, text in enumerate(texts):
        spans = _plain_spans(text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        (row,) = [r for r in found[n] if n != 3 or r.base_sha256 == digest][:1]
        assert row.base_sha256 == digest, text
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert digest == hashlib.sha256(",".join(
            s for s in row.spans.split(",") if s.split(":")[0] in PLAIN).encode()).hexdigest()


def test_long_runs_take_time_in_proportion():
    start = time.process_time()
    for text in ("7" * 1_000_000, "1." * 500_000, "a@" * 200_000, "a" * 500_000 + "@", "+1 " * 200_000, "1-" * 300_000):
        personal_spans(text)
    assert time.process_time() - start < 20
