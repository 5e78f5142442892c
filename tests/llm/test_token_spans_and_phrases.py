"""Token counts, tokenizer alignment and collocations against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenantpulse.llm import collocations, token_alignment, token_counts

SCHEMA = "doc_id long, text string, lang string, n_tokens string"


def odd_texts(count: int) -> list[str | None]:
    """Texts made up for the tests: scripts, spaces and control characters mixed."""
    rng = random.Random(5)
    parts = [*" \n\t\r;.,é日𓀀\x00\x1c\xa0x1", " ", " ", "the ", " of", "<s>", "<0x0A>", "<|endoftext|>", "Token", " "]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(count)]
    return [None, "", " ", "a ", "  ", "▁a", "a▁ b", "same text", "same text", "x" * 5000, *made]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return odd_texts(300)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if at == 9 else at, text, None, "clash") for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_token_counts_are_those_of_the_model(spark, docs, texts):
    model = SentencePieceProcessor(model_file=token_counts.default_model())
    expected = [(None if at == 9 else at, len((text or "").encode()), len(model.encode(text or "")))
                for at, text in enumerate(texts)]
    found = token_counts.count_tokens(spark, docs, limit=20).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == Counter(expected)
    assert all(r.over_limit == (r.n_tokens > 20) for r in found)
    assert token_counts.count_tokens(spark, docs.limit(0)).collect() == []


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Every pair of token occurrences that share a byte, by whole-text encoding."""
    a = Tokenizer.from_file(token_alignment.default_tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=token_alignment.default_tokenizer("piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()

    def spans(ids, pieces):
        end, out = 0, []
        for number, piece in zip(ids, pieces):
            out.append((number, end, end + len(piece)))
            end += len(piece)
        return out, b"".join(pieces)

    rows, counts = [], Counter()
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        in_a, bytes_a = spans(ids, [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids])
        ids = b.encode(text or "")
        in_b, bytes_b = spans(ids, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                                    b.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        links = [(i, j) for i, s, e in in_a for j, t, f in in_b if s < f and t < e]
        counts.update(links)
        cuts = sorted({e for _, _, e in in_a} & {f for _, _, f in in_b})
        groups = [",".join(str(i) for i, _, e in in_a if low < e <= high) + "|"
                  + ",".join(str(j) for j, _, f in in_b if low < f <= high) for low, high in zip([0, *cuts], cuts)]
        rows.append((len(in_a), len(in_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, j), count in counts.items():
        best[j] = max(best[j], count)
    return [(n_a, n_b, n_groups, len(links), sum(counts[link] == best[link[1]] for link in links),
             sum(map(counts.__getitem__, links)), digest) for n_a, n_b, n_groups, links, digest in rows]


def test_alignment_equals_comparing_all_tokens(spark, docs, texts):
    short = docs.where("text IS NULL OR length(text) < 1000")
    plain = plain_alignment([text for text in texts if text is None or len(text) < 1000])
    ids = [at for at, text in enumerate(texts) if text is None or len(text) < 1000]
    found, links = token_alignment.align_tokenizers(spark, short)
    assert Counter(map(tuple, found.collect())) == Counter((at, *row) for at, row in zip(ids, plain))
    assert links.where("best").groupBy("b_id").count().count() == links.select("b_id").distinct().count()
    assert sum(row[3] for row in plain) == links.agg({"total": "sum"}).first()[0]


def test_aligned_batches_are_kept_in_short_rows(texts, monkeypatch):
    aligner = token_alignment.load_aligner(*map(
        token_alignment.default_tokenizer, ("byte_bpe_50k.json", "piece_bpe_32k.model")))

    def totals() -> tuple[int, list[dict]]:
        kept = pa.Table.from_batches(token_alignment._align_batch(aligner, 7, pa.array(range(len(texts))), texts))
        own = [count for row in kept["counts"].to_pylist() for count in row or ()]
        known = pa.table({"place": range(len(own)), "total": own, "best": [1] * len(own)})
        longest = max(len(row or ()) for name in ("sizes", "pairs") for row in kept[name].to_pylist())
        return longest, token_alignment._text_totals(kept, known).to_pylist()

    whole = totals()
    monkeypatch.setattr(token_alignment, "ROW_VALUES", 20)
    monkeypatch.setattr(token_alignment, "ALIGNED_AT_ONCE", 300)
    assert whole[0] > 20 and totals() == (20, whole[1])


def test_alignment_of_nothing(spark, docs):
    assert token_alignment.align_tokenizers(spark, docs.limit(0))[0].collect() == []
    assert [r.n_links for r in token_alignment.align_tokenizers(spark, docs.where("doc_id < 2"))[0].collect()] == [0, 0]


def plain_collocations(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = set()
    for lang, own in counts.items():
        n = sum(count for phrase, count in own.items() if len(phrase) == 1)
        scored = []
        for phrase, a in own.items():
            if a < least or len(phrase) == 1:
                continue
            if any(len(other) > len(phrase) and 100 * b >= 80 * a and b >= least
                   and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                   for other, b in own.items()):
                continue
            score, _, left, right = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k,
                                         own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return result


@pytest.mark.parametrize("codes", [collocations.MOST_CODES, 0])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, codes):
    monkeypatch.setattr(collocations, "MOST_CODES", codes)
    monkeypatch.setattr(collocations, "BUCKET_WORDS", 500)
    rng = random.Random(3)
    vocabulary = ["Red", "red", "fox", "é日", "runs\t", "far", "a", "b", "c", "home.", "\x0bnow", "or,", *"defghij"]
    texts = [" ".join(rng.choices(vocabulary, rng.choices(range(1, 20), k=len(vocabulary)), k=rng.randint(0, 40)))
             for _ in range(300)]
    texts += [None, "", "one fixed phrase here and more", *["one fixed phrase here and there"] * 12]
    rows = [(text, rng.choice(["en", "en", None, "fr"])) for text in texts]
    docs = spark.createDataFrame([(at, text, lang, "x") for at, (text, lang) in enumerate(rows)], SCHEMA)
    found = collocations.find_collocations(spark, docs.repartition(4), least=4, top=50)
    assert set(map(tuple, found.collect())) == plain_collocations(rows, 4, 50)


def test_collocations_of_nothing(spark, docs):
    assert collocations.find_collocations(spark, docs.limit(0)).collect() == []
    assert collocations.find_collocations(spark, docs.where("doc_id < 2")).collect() == []
