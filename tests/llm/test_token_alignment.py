"""Token alignment against a plain version, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import token_alignment as alignment

SCHEMA = "doc_id bigint, text string, block string, a string, docs string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def vocabularies():
    return tuple(alignment.read_file(os.path.join(FOLDER, name))
                 for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def texts():
    rng = random.Random(7)
    letters = "aeint ñß漢字é 𝄞1.,\n\t'\"<>▁ ́"
    odd = ["".join(rng.choice(letters[:n]) for _ in range(rng.randrange(80)))
           for n in (6, 12, 16, 20, len(letters)) for _ in range(12)]
    return odd + [None, "", " ", "   two  blanks ", "a" * 5000, "▁", "<|endoftext|>", "<s> </s>",
                  "<0x41>", "it's we'll", "word " * 300, "漢" * 200, "x\r\n" * 70, odd[0], odd[0]]


def plain_alignment(documents):
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    byte_of, free = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            byte_of[chr(b)] = b
        else:
            byte_of[chr(free)], free = b, free + 1
    rows, counts = [], Counter()
    for doc_id, text in documents:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((doc_id, 0, 0, [], Counter()))
            continue

        def ends(tokens):
            return [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]

        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(([i for i, e in zip(a, a_ends) if start < e <= end],
                           [i for i, e in zip(b, b_ends) if start < e <= end]))
            start = end
        links = Counter((i, j) for left, right in groups for i in left for j in right)
        counts.update(links.keys())
        rows.append((doc_id, len(a), len(b), groups, links))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    for doc_id, n_a, n_b, groups, links in rows:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (doc_id, n_a, n_b, len(groups), sum(links.values()),
               sum(n for p, n in links.items() if counts[p] == most[p[0]]),
               sum(n * counts[p] for p, n in links.items()),
               hashlib.sha256(written.encode()).hexdigest() if n_a else ""), written


@pytest.mark.parametrize("block_links", [300, 1 << 22])
def test_alignment_matches_a_plain_version(spark, tmp_out, vocabularies, block_links):
    documents = list(enumerate(texts())) + [(None, "no id")]
    df = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in documents], SCHEMA)
    index = alignment.pair_index(df.repartition(3), *vocabularies, block_links=block_links)
    index.write.parquet(f"{tmp_out}/index")
    got = alignment.aligned_documents(spark.read.parquet(f"{tmp_out}/index")).collect()
    want = [row for row, _ in plain_alignment(documents)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_token_groups_are_written_out(spark, vocabularies):
    documents = list(enumerate(texts()[-15:]))
    df = spark.createDataFrame(documents, "doc_id long, text string")
    got = alignment.add_token_groups(df, *vocabularies).collect()
    want = {row[0]: written for row, written in plain_alignment(documents)}
    assert {r.doc_id: r.token_groups for r in got} == want


def test_empty_table(spark, tmp_out, vocabularies):
    alignment.pair_index(spark.createDataFrame([], SCHEMA), *vocabularies).write.parquet(
        f"{tmp_out}/index")
    assert alignment.aligned_documents(spark.read.parquet(f"{tmp_out}/index")).count() == 0
