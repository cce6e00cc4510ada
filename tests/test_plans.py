"""Physical-plan properties and ANSI independence of the main queries."""

import os
import re

import pytest

from featurelab.plans import concrete, loans, ticks


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [loans.missing_report, loans.cardinality_report, loans.column_stats])
def test_loan_reports_scan_the_table_once(spark, data_root, query):
    plan = executed_plan(query(spark, os.path.join(data_root, "sf0.01")))
    scans = re.findall(r"FileScan parquet .*?Location: [^\[]*\[([^\]]*)\]", plan)
    assert len(scans) == 1, plan
    assert "applications_train" in scans[0]


def bracket_groups(text):
    """Top-level ``[...]`` groups of a plan node's arguments."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1 : i])
    return groups


def is_unpartitioned_window(line):
    """A Window node without partition columns.

    The plan string leaves out an empty partition list, so such a node shows
    its window expressions and then only the sort order (or nothing).
    """
    m = re.search(r"\bWindow (\[.*)$", line)
    if not m:
        return False
    groups = bracket_groups(m.group(1))
    if len(groups) == 1:
        return True
    return len(groups) == 2 and re.search(r" (ASC|DESC) NULLS", groups[1]) is not None


def unpartitioned_window_subtrees(plan):
    """For each Window with no partition columns, the lines of its subtree."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if is_unpartitioned_window(line):
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = []
            for nxt in lines[i + 1 :]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            out.append(sub)
    return out


def test_window_detection():
    assert is_unpartitioned_window("+- Window [sum(n#1) windowspecdefinition(b#2 ASC NULLS FIRST, x) AS w#3], [b#2 ASC NULLS FIRST]")
    assert not is_unpartitioned_window("+- Window [row_number() windowspecdefinition(b#2, t#4 ASC NULLS FIRST, x) AS r#5], [b#2], [t#4 ASC NULLS FIRST]")
    assert not is_unpartitioned_window("+- Window [count(1) windowspecdefinition(b#2, x) AS c#6], [b#2]")


@pytest.mark.parametrize(
    "query, at_least",
    [(ticks.row_index, 1), (ticks.next_price, 0), (ticks.q_values, 0), (loans.missing_report, 1)],
    ids=["row_index", "next_price", "q_values", "missing_report"],
)
def test_no_unpartitioned_window_over_rows(spark, data_root, query, at_least):
    plan = final_plan(query(spark, os.path.join(data_root, "sf0.01")))
    subtrees = unpartitioned_window_subtrees(plan)
    assert len(subtrees) >= at_least
    for sub in subtrees:
        # Above an aggregate: one row per block or per column, not per input row.
        assert any("HashAggregate" in s for s in sub), "\n".join(sub)


ANSI_QUERIES = [
    ticks.depth_features,
    ticks.q_values,
    loans.missing_report,
    loans.column_stats,
    loans.numeric_column_stats,
    loans.pairwise_corr,
    concrete.concrete_parse,
]


def rounded(rows):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("query", ANSI_QUERIES, ids=lambda q: q.__name__)
def test_same_results_with_ansi_on_and_off(spark, data_root, query):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = rounded(query(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]
