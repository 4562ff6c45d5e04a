"""Fill-in-middle texts against slices of the text, and back."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from strata.llm import fill_middle
from tests.llm.test_operators import ODD, docs


def plain_form(doc_id, text, seed, suffix_first_percent):
    """The transformation written with slices of the text."""
    lines = re.findall("[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < suffix_first_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_equal_slices_and_restore(spark):
    texts = ["one\ntwo\nthree", "é\n\n\nüber\n", "\n", "no break", "holds <M> a mark\n", "<P", "a\r\nb\x85c d\ne", "word " * 50_000 + "\nend", "<\nS>\n<S\n>\n"]
    rows = [(i, text) for i, text in enumerate(texts * 6)]
    found = fill_middle.restore_texts(fill_middle.fill_middle(docs(spark, rows), seed=7)).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found} == {i: plain_form(i, t, 7, 50) for i, t in rows}
    assert {r.doc_id: r.restored for r in found} == dict(rows)


def test_odd_rows(spark):
    found = fill_middle.restore_texts(fill_middle.fill_middle(docs(spark, ODD), seed=7)).collect()
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in ODD)
    assert [r.form for r in found if not r.output] == ["plain", "plain"]
    assert fill_middle.fill_middle(docs(spark, []), seed=7).count() == 0
    assert {r.form for r in fill_middle.fill_middle(docs(spark, ODD), seed=7, percent=0).collect()} == {"plain"}
    incomplete = spark.createDataFrame([("x", None), (None, "psm")], "output string, form string")
    assert [r.restored for r in fill_middle.restore_texts(incomplete).collect()] == [None, None]


@given(st.binary(max_size=40), st.integers(0, 40), st.integers(0, 40), st.booleans())
def test_any_cuts_are_undone(data, one, two, suffix_first):
    cuts = sorted((min(one, len(data)), min(two, len(data))))
    if any(s in data for s in (fill_middle.PREFIX, fill_middle.SUFFIX, fill_middle.MIDDLE)):
        return
    changed = bytearray(data)
    fill_middle.rearranged(changed, tuple(cuts), suffix_first)
    fill_middle.restored(changed, "spm" if suffix_first else "psm")
    assert changed == data
