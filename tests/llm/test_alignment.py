"""Token alignment against loops over every pair of tokens."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from vectorframe.llm import alignment, queries

TEXTS = [
    "Hello world, tokens differ!", "  two  blanks\tand\r\nlines \n", "Grüße aus Zürich, 東京 と ναι", "<|endoftext|> <s> </s> <0x41>", "▁ is read as a blank",
    None, "", " ", "a", "naïve cafés 😀👍🏽 end", "Hello world, tokens differ!", "x" * 3000 + " hello", "hello " * 500, "\x00\x01 control",
]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    a_model = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {" ": "Ġ"}
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}

    def spans(pieces):
        out, at = [], 0
        for i, piece in pieces:
            out.append((i, at, at + len(piece)))
            at += len(piece)
        return out

    def one(text):
        if not text:
            return [], [], [], ""
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in b_model.encode(text):
            piece = b_model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
            return [], [], [], ""
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, last = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            inside = [",".join(str(i) for i, s, e in side if last <= s and e <= end) for side in (a, b)]
            groups.append("|".join(inside))
            last = end
        return a, b, links, ";".join(groups)

    found = [one(t) for t in TEXTS]
    counts = Counter(link for *_, links, _ in found for link in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (k, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[x] == most[x[1]] for x in links),
         sum(counts[x] for x in links), sha256(groups.encode()).hexdigest() if groups else "")
        for k, (a, b, links, groups) in enumerate(found)
    ]


@pytest.mark.parametrize("max_pairs", [alignment.MAX_PAIRS, 5, 0])
def test_links_and_groups_equal_those_of_plain_loops(spark, tmp_path, monkeypatch, expected, max_pairs):
    rate = alignment.rate_links
    monkeypatch.setattr(alignment, "rate_links", lambda df: rate(df, max_pairs))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.align_tokenizers(spark, str(tmp_path)).collect())) == expected
    assert expected[3][1] and not expected[4][1] and not expected[5][1]


def test_a_table_without_rows_gives_none(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.align_tokenizers(spark, str(tmp_path)).collect() == []
