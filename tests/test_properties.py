"""Property tests: random well-formed inputs against Python's own readers and exact round trips."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.sources import interactions as csv_lines
from basketry.sources import itemset_text

PLAIN = st.text(alphabet="ab1 _-é", min_size=0, max_size=6).filter(lambda x: '"' not in x and "," not in x)
QUOTED = st.text(alphabet='ab ,"é', min_size=0, max_size=6).map(lambda x: '"' + x.replace('"', '""') + '"')
FIELD = st.one_of(PLAIN, QUOTED)
LINE = st.lists(FIELD, min_size=1, max_size=4).map(",".join)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=12), st.booleans())
def test_csv_lines_parse_like_python(spark, lines, carriage_returns):
    texts = ["user_id,business_id"] + lines
    raw = [t + ("\r" if carriage_returns else "") for t in texts]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(raw)], "file string, line_no int, line string")
    got = sorted((r["line_no"], r["user_id"], r["business_id"]) for r in csv_lines.parse_interaction_lines(df).collect())
    want = []
    for i, text in enumerate(texts):
        if i == 0 or text == texts[0] or text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) >= 2 and fields[0] and fields[1]:
            want.append((i + 1, fields[0], fields[1]))
    assert got == sorted(want)


ITEM = st.text(alphabet="abAB12 -_!é,", min_size=1, max_size=5)


@SETTINGS
@given(st.lists(st.lists(ITEM, min_size=1, max_size=4), min_size=1, max_size=8))
def test_itemset_text_round_trip(spark, itemsets):
    rows = [("run", i + 1, itemset, len(itemset)) for i, itemset in enumerate(itemsets)]
    df = spark.createDataFrame(rows, itemset_text.SAVED_ITEMSETS)
    rendered = itemset_text.render_saved_lines(df)
    assert rendered.where("line is null").count() == 0
    back = itemset_text.load_saved_itemsets(rendered)
    assert sorted((r["line_no"], tuple(r["itemset"])) for r in back.collect()) == \
        sorted((i + 1, tuple(x)) for i, x in enumerate(itemsets))
