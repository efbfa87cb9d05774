from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.functions.actions import LABEL_TOKEN_IDS
from shopstream.operators.intent_prep import labelled_intent_set

CASES = [
    (["view", "add", "purchase", "detail"], (1, [0, 6, 2, 5, 1])),
    (["add", "purchase", "view", "purchase", "detail"], (1, [0, 2, 6, 1])),
    (["add", "purchase", "purchase"], (1, [0, 2, 1])),
    (["add", "remove"], (0, [0, 2, 3, 1])),
    (["purchase", "add", "purchase"], None),
    (["view"], None),
    (["add", "click"], None),
]


def plain_label(tokens):
    """Plain-Python statement of the labelling rule, for comparison."""
    if any(t not in LABEL_TOKEN_IDS for t in tokens):
        return None
    if "purchase" in tokens:
        if "add" not in tokens or tokens.index("purchase") < tokens.index("add"):
            return None
        p = tokens.index("purchase")
        rest = tokens[p + 1:]
        cut = tokens[:p + 1 + rest.index("purchase")] if "purchase" in rest else tokens
        kept = cut[:p] + cut[p + 1:]
        return 1, [0] + [LABEL_TOKEN_IDS[t] for t in kept] + [1]
    if "add" in tokens:
        return 0, [0] + [LABEL_TOKEN_IDS[t] for t in tokens] + [1]
    return None


def run(spark, seqs):
    df = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(seqs)],
                               "session_id_hash string, tokens array<string>")
    return {r.session_id_hash: (r.label, list(r.tokens)) for r in labelled_intent_set(df).collect()}


def test_fixture_cases(spark):
    got = run(spark, [c[0] for c in CASES])
    for i, (_, want) in enumerate(CASES):
        assert got.get(f"s{i}") == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["add", "purchase", "view", "detail", "remove", "click"]),
                         min_size=1, max_size=8), min_size=1, max_size=20))
def test_matches_plain_rule(spark, seqs):
    got = run(spark, seqs)
    for i, s in enumerate(seqs):
        assert got.get(f"s{i}") == plain_label(s)
