"""Repeated passages against a plain version."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessitura.llm import repeated_lines


def made_up_texts(seed=6, lengths=(30, 49, 50, 51, 64, 90, 200)):
    """Texts of words that occur once, with shared passages in the middle of lines; and the passages to be found."""
    rng = random.Random(seed)
    passages = [[f"ä{i}w{k}" for k in range(n)] for i, n in enumerate(lengths * 3)]
    texts, wanted, first = {}, [], {}
    for doc in range(60):
        text = ""
        for k in range(rng.randrange(4)):
            text += "".join(f"own{doc}x{k}x{i}" + rng.choice([" ", "  ", "\n"]) for i in range(rng.choice([1, 7, 40])))
            which = rng.randrange(len(passages))
            start, words = len(text), passages[which]
            text += rng.choice([" ", "  ", "\n"]).join(w.upper() if doc % 2 else w for w in words)
            if which in first and len(words) >= 50:
                wanted.append((doc, start, len(text), len(words), first[which]))
            first.setdefault(which, doc)
            text += rng.choice([" ", "\n\n"])
        texts[doc] = text + f"end{doc}"
    return texts, sorted(wanted)


def test_passages_inside_lines_are_found_whole(documents):
    texts, wanted = made_up_texts()
    docs = documents([(i, t, None, None) for i, t in texts.items()] + [(None, texts[3], None, None), (77, None, None, None), (78, "", None, None)])
    docs = docs.withColumn("start", F.lit("x")).withColumn("line", F.lit("y"))
    assert len(wanted) > 20
    assert sorted(tuple(r) for r in repeated_lines.repeated_passages(docs).collect()) == wanted
    cut = repeated_lines.without_passages(docs)
    assert cut.columns == docs.columns
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found.pop(None) == texts[3] and found.pop(77) is None and found.pop(78) == ""
    for doc, start, stop, *_ in reversed(wanted):
        texts[doc] = texts[doc][:start] + texts[doc][stop:]
    assert found == texts


def test_lines_are_cut_alike_wherever_they_stand():
    rng = np.random.default_rng(2)
    shared = rng.integers(0, 1 << 60, 300, dtype=np.uint64)
    ends = []
    for own in (0, 13, 500):
        hashes = np.concatenate([rng.integers(0, 1 << 60, own, dtype=np.uint64), shared, rng.integers(0, 1 << 60, 9, dtype=np.uint64)])
        ends.append({e - own for e in repeated_lines.line_ends(hashes) if own + 20 < e < own + 280})
    assert ends[0] == ends[1] == ends[2] and len(ends[0]) > 20
    same = repeated_lines.line_ends(np.zeros(1000, np.uint64))
    assert max(np.diff(same, prepend=0)) <= repeated_lines.LONGEST and same[-1] == 1000


def test_passages_name_the_document_that_keeps_them(documents):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = documents([(5, f"a\n{passage}", None, None), (9, f"{passage}\nb", None, None), (9, f"{passage}\nb", None, None), (7, "a\nshort line", None, None),
                      (8, "short line", None, None)])
    assert [tuple(r) for r in repeated_lines.repeated_passages(docs).collect()] == [(9, 0, len(passage), 60, 5)]
    assert repeated_lines.repeated_passages(documents([])).count() == 0
