"""CSV feed numbering, checks and loads against a plain-Python statement of
the feed rules, on the shared test tables, the odd copy and small made-up
feeds with edge cases."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest

from shopstar import jobs, schemas

from comparing import assert_same_rows, data_dir, rows_of

# Expected header and (column, kind, limit) per feed, written out from the feed rules.
RULES = {
    "customers": [("full_name", "text", 100), ("email", "text", 150), ("city", "text", 100), ("signup_date", "date", None)],
    "products": [("title", "text", 200), ("category", "text", 100), ("price", "money", None)],
    "orders": [
        ("customer_id", "int64", None),
        ("product_id", "int64", None),
        ("quantity", "int32", None),
        ("order_date", "date", None),
        ("status", "text", 50),
    ],
    "payments": [("order_id", "int64", None), ("payment_date", "date", None), ("amount", "money", None), ("method", "text", 50)],
}


def header_of(feed):
    return ",".join(c for c, _, _ in RULES[feed])


def parse(raw, kind, limit):
    """(value, problem) for one raw field."""
    if raw == "":
        return None, None
    if kind == "text":
        return raw, ("length" if len(raw.rstrip(" ")) > limit else None)
    if kind == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            try:
                return dt.date.fromisoformat(raw), None
            except ValueError:
                pass
        return None, "type"
    if kind == "money":
        if re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", raw):
            return Decimal(raw).quantize(Decimal("0.01")), None
        return None, "type"
    bits = 64 if kind == "int64" else 32
    if re.fullmatch(r"-?[0-9]+", raw) and -(2 ** (bits - 1)) <= int(raw) < 2 ** (bits - 1):
        return int(raw), None
    return None, "type"


def brute_force(lines):
    """Every data line judged: dicts with feed, file_name, line_no, row_id,
    accepted, reason, values, problems."""
    lines = {(f, n): (feed, text) for f, n, feed, text in lines}  # copies collapse
    headers = {f: text for (f, n), (feed, text) in lines.items() if n == 1}
    out, counters = [], Counter()
    for (f, n), (feed, text) in sorted(lines.items(), key=lambda kv: (kv[0][0].encode(), kv[0][1])):
        if n <= 1 or text == "":
            continue
        counters[feed] += 1
        fields = text.split(",")
        rules = RULES[feed]
        problems, values = [], []
        count_ok = len(fields) == len(rules)
        if count_ok:
            for raw, (col, kind, limit) in zip(fields, rules):
                value, problem = parse(raw, kind, limit)
                values.append(value)
                if problem:
                    problems.append((col, raw, problem))
        header_ok = headers.get(f) == header_of(feed)
        kinds = {p for _, _, p in problems}
        reason = (
            "header" if not header_ok
            else "field_count" if not count_ok
            else "type" if "type" in kinds
            else "length" if "length" in kinds
            else None
        )
        out.append(dict(feed=feed, file_name=f, line_no=n, row_id=counters[feed], header_ok=header_ok,
                        count_ok=count_ok, accepted=reason is None, reason=reason, values=values, problems=problems))
    return out, headers, {f: feed for (f, _), (feed, _) in lines.items()}


def lines_of(spark, folder):
    return [tuple(r) for r in spark.read.parquet(data_dir(folder) + "/feed_lines.parquet")
            .select("file_name", "line_no", "feed", "line").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def expected(spark, folder):
    return brute_force(lines_of(spark, folder))


def test_load_order_ids(spark, folder, expected):
    judged, _, _ = expected
    want = Counter((j["feed"], j["file_name"], j["line_no"], j["row_id"]) for j in judged)
    assert_same_rows(rows_of(jobs.load_order_ids(spark, data_dir(folder))), want, "load_order_ids")


def test_header_errors(spark, folder, expected):
    _, headers, file_feed = expected
    want = Counter((f, feed, headers.get(f)) for f, feed in file_feed.items() if headers.get(f) != header_of(feed))
    assert_same_rows(rows_of(jobs.feed_header_errors(spark, data_dir(folder))), want, "feed_header_errors")


def test_type_violations(spark, folder, expected):
    judged, _, _ = expected
    want = Counter()
    for j in judged:
        if not j["header_ok"]:
            continue
        if not j["count_ok"]:
            want[(j["file_name"], j["line_no"], j["feed"], None, None, "field_count")] += 1
        for col, raw, problem in j["problems"]:
            want[(j["file_name"], j["line_no"], j["feed"], col, raw, problem)] += 1
    assert sum(want.values()) > 0
    assert_same_rows(rows_of(jobs.feed_type_violations(spark, data_dir(folder))), want, "feed_type_violations")


def test_load_summary(spark, folder, expected):
    judged, _, file_feed = expected
    want = Counter()
    for feed in set(file_feed.values()):
        mine = [j for j in judged if j["feed"] == feed]
        reasons = Counter(j["reason"] for j in mine)
        files = sum(1 for v in file_feed.values() if v == feed)
        want[(feed, files, len(mine), reasons[None], reasons["header"], reasons["field_count"],
              reasons["type"], reasons["length"])] += 1
    assert_same_rows(rows_of(jobs.feed_load_summary(spark, data_dir(folder))), want, "feed_load_summary")


@pytest.mark.parametrize("feed", list(RULES))
def test_load_feed(spark, folder, expected, feed):
    judged, _, _ = expected
    want = Counter((j["row_id"], *j["values"]) for j in judged if j["feed"] == feed and j["accepted"])
    job = getattr(jobs, f"load_{feed[:-1]}_feed")
    assert_same_rows(rows_of(job(spark, data_dir(folder))), want, f"load {feed}")


def test_create_and_load_counts_and_rerun(spark, folder, expected):
    judged, _, _ = expected
    want = Counter()
    for feed in RULES:
        mine = [j for j in judged if j["feed"] == feed]
        ok = sum(j["accepted"] for j in mine)
        want[(feed, ok, len(mine) - ok)] += 1
    first = rows_of(jobs.create_and_load(spark, data_dir(folder), strict=False))
    assert_same_rows(first, want, "create_and_load")
    assert rows_of(jobs.create_and_load(spark, data_dir(folder), strict=False)) == first
    customers = spark.table("source.shop_customers")
    assert customers.count() == want_count(want, "customers")


def want_count(counter, feed):
    return next(ok for (f, ok, _) in counter if f == feed)
