import math
import random
import re

from cinelytics.llm import licenses
from tests.llm.conftest import documents


def test_phrases_and_notices(spark):
    texts = [
        "Released under the MIT License.", "mit\nLICENSE mit-license", "Licensed under CC BY-NC 4.0.",
        "The license of MIT", "Licensed under the Apache License, Version 2.0. And the GNU General Public License!",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "MİT license", "mit license" + " word" * 5000 + " mit license", "nothing here", "Redistribution of income", None, ""]
    rows = [tuple(r)[1:] for r in licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [r[:6] for r in rows] == [
        (5, 1, 3, 3, "mit", "mit"), (4, 2, 0, 2, "mit", "mit"), (7, 0, None, None, "", "cc-by-nc"),
        (4, 0, None, None, "", ""), (14, 2, 3, 11, "apache,gpl", "apache,gpl"),
        (14, 0, None, None, "", "bsd"), (2, 0, None, None, "", ""), (5004, 2, 0, 5002, "mit", "mit"),
        (2, 0, None, None, "", ""), (3, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]
    assert rows[0][6] == 1 and rows[8][6] == 0 and all(0 <= r[6] <= 1 for r in rows)


def test_every_notice_of_a_text_counts(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
    every = " and then ".join(text for _, text, _ in licenses.TEMPLATES)
    texts = [f"{grant} Licensed under CC BY 4.0.", every, f"{every} {'filler ' * 3000} {every}"]
    rows = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()
    labels = ",".join(sorted({label for label, _, _ in licenses.TEMPLATES}))
    assert [(r.labels, r.score) for r in rows] == [("cc-by,mit", 1), (labels, 1), (labels, 1)]


def _by_trying_every_start(texts):
    """Labels and best sufficient share of each text, by comparing every template at every place."""
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) for t in texts]
    vocabulary = {w for _, text, _ in licenses.TEMPLATES for w in text.split()}
    rarity = {w: math.log((1 + len(texts)) / max(1, sum(w in words for words in split))) for w in vocabulary}
    for words in split:
        found = {label: 1.0 for p, label in licenses.PHRASES.items() if f" {p} " in f" {' '.join(words)} "}
        best = 0.0
        for label, text, key in licenses.TEMPLATES:
            template = text.split()
            for start in range(-len(template), len(words)):
                fits = [0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(template)]
                kept = " ".join(w if ok else "-" for w, ok in zip(template, fits))
                share = sum(rarity[w] for w, ok in zip(template, fits) if ok) / sum(rarity[w] for w in template)
                if share >= licenses.SHARE and f" {key} " in f" {kept} ":
                    found[label], best = 1.0, max(best, share)
        yield ",".join(sorted(found)), best


def test_rare_words_propose_every_notice(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(150):  # notices with words lost, changed or put in
        words = []
        for _, text, _ in rng.sample(licenses.TEMPLATES, rng.randint(0, 3)):
            words += [w if rng.random() > 0.06 else rng.choice(["", "other", "the software"]) for w in text.split()]
            words += rng.choices(["the", "software", "notes", "license", "of"], k=rng.randint(0, 9))
        texts.append(" ".join(words[rng.randint(0, 2):]))
    rows = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()
    expected = list(_by_trying_every_start(texts))
    assert [r.labels for r in rows] == [labels for labels, _ in expected]
    assert all(abs(r.score - best) < 1e-5 for r, (_, best) in zip(rows, expected) if best)


def test_odd_rows(odd_docs, no_docs):
    assert licenses.scan(odd_docs).count() == odd_docs.count()
    assert licenses.scan(no_docs).count() == 0
