"""Operators on single texts: tokens, license notices, personal data."""

import hashlib
import itertools
import random
import re
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from launchlift.llm import bpe, jobs, license_notices, personal_data, sentence_pieces, span_tagger, token_counts, word_table
from launchlift.llm.vocabulary import load_vocabulary

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "!", "é", "ñ", "漢字", "😀", "1", "\x1c", "\x85", "\xa0",
         "<|endoftext|>", "<|endof", "ing", "tion", "-" * 7, "nation"]


def random_texts(count: int, parts: int) -> list[str]:
    dice = random.Random(4)
    return ["".join(dice.choice(PARTS) for _ in range(dice.randint(0, parts))) for _ in range(count)]


def test_codec_gives_the_library_s_tokens_and_text(spark, vocabulary):
    texts = random_texts(3000, 14) + ["ab" * 3000, "x" * 5000, "é" * 500, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    ids = rows.select("id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    found = ids.select("id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("text"), bpe.token_count(F.col("ids")).alias("n"))
    both = rows.select("id", bpe.round_trip(F.col("text"), vocabulary).alias("f")).select("id", "f.ids", "f.text")
    assert sorted(both.collect()) == sorted(found.select("id", "ids", "text").collect())
    library = Tokenizer.from_file(vocabulary)
    for row in found.collect():
        want = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert list(array("I", row.ids)) == want and row.n == len(want)
        assert row.text == library.decode(want, skip_special_tokens=False)


def test_pieces_equal_the_library_s(spark, piece_model, monkeypatch):
    monkeypatch.setattr(word_table, "BLOCK_BYTES", 2000)  # so that texts fall into several tables
    texts = random_texts(2000, 12) + ["▁", "a▁ ▁b ", "<s>", "<0x41>", "\x00", "x" * 5000, "word " * 3000, " ", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    library = SentencePieceProcessor(model_file=piece_model)
    for row in rows.select("id", sentence_pieces.round_trip(F.col("text"), piece_model).alias("f")).collect():
        want = library.encode(texts[row.id] or "", add_bos=True, add_eos=True)
        assert list(array("I", row.f.ids)) == want
        assert row.f.text == library.decode(want)
    assert rows.limit(0).select(sentence_pieces.round_trip(F.col("text"), piece_model)).collect() == []


def test_both_ways_to_merge_agree(vocabulary):
    merges = load_vocabulary(vocabulary).merges
    for word in (b"internationalisation" * 8, "éàü".encode() * 30, b"aaaaaaab" * 20, b"x"):
        assert bpe.merge_by_scan(word, merges) == bpe.merge_by_heap(word, merges)


def test_counts_hold_at_every_prefix(vocabulary):
    own, library = token_counts.prefix_counts(vocabulary), Tokenizer.from_file(vocabulary)
    for text in random_texts(400, 8):
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert own.prefixes(text).tolist() == want
        for limit in (0, 3):
            total, fit = own.fit(pa.array(["word", text, " words,"]), limit)
            assert (total[1], fit[1]) == (want[-1], max(i for i, n in enumerate(want) if n <= limit))


def test_token_budget_of_null_and_long_texts(spark, vocabulary):
    rows = spark.createDataFrame([(1, None), (2, "word " * 4000)], "id long, text string")
    budget = token_counts.token_budget(F.col("text"), vocabulary, 100)
    found = {r.id: r.b for r in rows.select("id", budget.alias("b")).collect()}
    assert tuple(found[1]) == (0, 0)
    assert found[2].n_tokens > 4000 and found[2].fit_chars == 499


@pytest.mark.parametrize(
    ("text", "base", "labels"),
    [
        ("Under the GNU General\nPublic-License, v3", ["gpl"], ["gpl"]),
        ("GNU Genral Public Licence", [], ["gpl"]),
        ("CC-BY 4.0", ["cc-by"], ["cc-by"]),
        ("Apche License", [], ["apache"]),
        ("permit license", [], []),
        ("", [], []),
    ],
)
def test_license_notices(text, base, labels):
    found = license_notices.scan(text)
    assert (found[4], found[5]) == (base, labels)


def test_license_places_are_counted_by_words(spark):
    rows = spark.createDataFrame([(1, "x MIT License y mit license"), (2, None)], "id long, text string")
    found = {r.id: r.f for r in rows.select("id", license_notices.license_notices(F.col("text")).alias("f")).collect()}
    assert tuple(found[1])[:4] == (6, 2, 1, 4)
    assert tuple(found[2])[:4] == (0, 0, None, None)


def naive_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are defined, without care for long runs."""
    found = []
    for kind, pattern in enumerate(
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    ):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else False,
                14 <= len(digits) <= 19 and personal_data.luhn(digits),
                10 <= len(digits) <= 15,
            )
            if good[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_match_their_definition():
    dice = random.Random(2)  # random signs, and numbers and addresses invented for the test
    parts = [*"a.@-+ 12()", "a@b.c", "1.2.3.4", "4539148803436467", "255", "000"]
    for _ in range(20_000):
        text = "".join(dice.choice(parts) for _ in range(dice.randint(0, 25)))
        assert personal_data.pattern_spans(text) == naive_spans(text)


def test_documents_count_each_kind_wherever_it_stands(spark, tmp_path):
    # Invented personal data.
    texts = [
        "+1 202 555 0143, a@b.org, c@d.org, 10.0.0.1, e@f.org",
        "4111 1111 1111 1111 and 10.0.0.2 and +44 20 7946 0958 é😀 x@y.zz",
        "10.0.0.1 10.0.0.2 300.1.1.1 10.0.0.3",
        "",
        None,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = naive_spans(text or "")
        assert found[i][1:5] == tuple(sum(kind == k for _, kind, _ in want) for k in range(4))
        listed = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in want)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_long_runs_take_no_longer():
    for text in ("1" * 200_000, "a" * 200_000, "a@" * 50_000, "1." * 100_000):
        personal_data.pattern_spans(text)


def test_tagger_adds_what_the_patterns_miss(spark):
    # Invented personal data.
    texts = ["Please call (375) 555-4393 now", "mail john.doe@example.com", "nothing here 12.5", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = rows.select("id", "text", personal_data.personal_data(F.col("text")).alias("f"))
    masked = found.select("id", "f", personal_data.masked(F.col("text")).alias("text"))
    got = {r.id: r for r in masked.collect()}
    assert got[0].f.patterns == [] and got[0].text == "Please call [phone] now"
    assert got[1].text == "mail [email]"
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]


def test_spans_depend_on_their_text_alone():
    # Invented personal data, moved step by step over the border of two windows.
    dice, tagger = random.Random(3), personal_data.trained_tagger()
    filler = " ".join(dice.choice(["the", "report", "was", "late", "again", "and", "went", "home"]) for _ in range(400))
    for data in ("(375) 555-4393", "jane_doe [at] mailbox [dot] example [dot] org"):
        starts = [filler[:n].rsplit(" ", 1)[0] + " " for n in range(400, 560, 8)]
        texts = [start + data + " " + filler for start in starts] + ["", "x"]
        found = personal_data.tagged_spans(texts, tagger)
        assert all(len(s) <= a and text[a:b] == data for s, text, ((a, _, b),) in zip(starts, texts, found))
        assert found == [personal_data.tagged_spans([text], tagger)[0] for text in texts]


def test_windows_that_disagree_are_decoded_as_one(monkeypatch):
    dice = np.random.default_rng(8)
    n, kinds = span_tagger.UNITS, 4
    shapes = [(9, 4 * n), (n, 4 * n), (9, 4 * n), (n, 4 * n), (2 * n + 1, kinds), (kinds, kinds)]
    tagger = span_tagger.Tagger(*(dice.normal(size=s).astype(np.float32) for s in shapes))
    tagger.transitions[:] = np.where(np.eye(kinds), 20, -20)  # tags that last, so that far votes decide
    monkeypatch.setattr(span_tagger, "WINDOW", 12)
    monkeypatch.setattr(span_tagger, "SHARED", 2)
    widths, decode = [], span_tagger.Tagger.decode
    monkeypatch.setattr(span_tagger.Tagger, "decode", lambda self, votes: widths.append(len(votes)) or decode(self, votes))
    texts = [dice.integers(0, 9, size).astype(np.uint8) for size in (0, 1, 12, 13, 40, 300)]
    together = tagger.tag(texts)
    assert max(widths) > 13  # some windows were joined
    assert together.tolist() == [t for text in texts for t in tagger.tag([text])]


def test_decoding_finds_the_best_tags():
    dice = np.random.default_rng(9)
    tagger = span_tagger.Tagger(*[None] * 5, dice.normal(size=(3, 3)))
    votes = dice.normal(size=(6, 3, 5)).astype(np.float32)
    score = lambda tags, w: sum(votes[t, k, w] for t, k in enumerate(tags)) + sum(tagger.transitions[a, b] for a, b in zip(tags, tags[1:]))
    best = [max(itertools.product(range(3), repeat=6), key=lambda tags: score(tags, w)) for w in range(5)]
    assert tagger.decode(votes.copy()).T.tolist() == list(map(list, best))
