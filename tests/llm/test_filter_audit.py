import re
from itertools import permutations

import pytest

from shopstream.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int, text string, part string"


def expected(rows, labels):
    """Applies every order of the filters to every document."""
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(
                other is not None and other < doc_id and (t or "") == text for other, t, _ in rows)})
    good = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic = {doc_id for doc_id, _, toxic in labels if toxic == 1} - {None}
    out = {}
    for part in {source or "" for *_, source in rows}:
        ids = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                removed = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                shapley[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(fails[i][name] for i in ids) - len(removed),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in ids),
                    sum(rows[i][0] in good for i in removed), sum(rows[i][0] in toxic for i in removed)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return {key: tuple(values) for key, values in out.items()}


@pytest.fixture
def audit(spark):
    def run(rows, labels):
        docs = spark.createDataFrame([(*row, 7, "x") for row in rows],
                                     "doc_id long, text string, source string, mask int, digest string")
        marks = spark.createDataFrame([(*row, "x", "y") for row in labels], LABELS)
        got = filter_audit.audit_filters(docs, marks).collect()
        assert len(got) == len({tuple(row)[:3] for row in got})
        return {tuple(row)[:3]: tuple(row)[3:] for row in got}
    return run


def test_audit_equals_applying_every_order(audit, words):
    texts = [words(220), words(220) + " $5", words(150), "A B C " * 90, "the same " * 120, words(210).upper(), "", None]
    rows = [(i, texts[i * i % len(texts)], [None, "", "web", "böök"][i % 4]) for i in range(40)]
    rows += [(3, rows[3][1], "web"), (3, rows[3][1], "web"), (None, texts[0], "web"), (None, None, None)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 40, 2)] + [(4, 1, None), (4, None, 1), (None, 1, 1)]
    assert audit(rows, labels) == expected(rows, labels)


def test_empty_tables(audit):
    assert audit([], []) == {}
    assert len(audit([(1, "x", "a")], [])) == 600
