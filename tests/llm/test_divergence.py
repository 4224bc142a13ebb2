"""The divergence audit against its definition, term by term."""

import random
import re
from collections import Counter

from pollwise.llm import divergence
from pollwise.llm.divergence import SCALE, source_divergence


def expected(rows, least, top):
    rows = [tuple(r[c] or "" for c in ("lang", "source", "text")) for r in rows]
    found = set()
    for lang in {r[0] for r in rows}:
        texts = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t))) for own, s, t in rows if own == lang]
        documents = Counter(term for _, terms in texts for term in set(terms))
        kept = sorted(t for t, n in documents.items() if n >= least)
        counts = {s: Counter() for s, _ in texts}
        for s, terms in texts:
            counts[s].update(t for t in terms if t in set(kept))
        counts[None] = sum(counts.values(), Counter())

        def share(s, term, counts=counts, kept=kept):
            return 1 + SCALE * (counts[s][term] + 2) // (sum(counts[s].values()) + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in counts:
            if s is None:
                continue
            pairs = [(-sum(apart(share(s, t), share(o, t)) for t in kept), o) for o in counts if o not in (None, s)]
            terms = [(-apart(share(s, t), share(None, t)), t) for t in kept if counts[s][t] and share(s, t) > share(None, t)]
            for part, items, n in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))[:n]
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return found


def test_audit_equals_its_definition(spark):
    chance = random.Random(5)
    words = ["Été", "a", "the", "THE", "of", "x1y", "naïve", *(f"w{'abcdefghij'[i % 10]}{'klmnop'[i // 10]}" for i in range(60))]
    rows = [
        (chance.choice(["en", "en", None, "", "fr"]), chance.choice(["a", "b", "b", "c", None]), chance.choices([" ".join(chance.choices(words, k=chance.randrange(60))), None], [9, 1])[0])
        for _ in range(150)
    ]
    rows += [("en", "silent", "123 456"), ("de", "alone", "one two"), ("de", "other", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = [tuple(r) for r in source_divergence(docs, least_documents=3, top_terms=4).collect()]
    assert len(found) == len(set(found)) and set(found) == expected([r.asDict() for r in docs.collect()], 3, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "Ab cd,éf  gh1ij ".encode() * 9
    whole = Counter(t for part in divergence.terms_of(text) for t in part)
    for size in range(1, 20):
        monkeypatch.setattr(divergence, "_PIECE", size)
        assert Counter(t for part in divergence.terms_of(text) for t in part) == whole

