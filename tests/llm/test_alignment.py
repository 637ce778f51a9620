import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from propensia.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = (os.path.join(FOLDER, f) for f in (alignment.BYTE_LEVEL, alignment.PIECES))

# Made up for the test: odd spacing, special tokens as text, letters of several bytes and a text that isn't spelled byte by byte.
TEXTS = ["The quick brown fox isn't quick.", None, "", " ", "  two  spaces \n and\n  lines \t", "<|endoftext|> </s> <s>", "Größe ünd 東京タワー 🚀🚀",
         "a▁b", "x\x00y \x1c z", "The quick brown fox isn't quick.", "word " * 1500, "unbroken" * 400, " no break　", "é ﬁ"]


def by_hand(texts):
    """The alignment of each text by plain loops over whole-text encodings."""
    t, p = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    t.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(alignment.byte_characters())}
    rows, texts_with = [], Counter()
    for text in texts:
        a = t.encode(" " + text, add_special_tokens=False).ids if text else []
        b = p.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in t.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append(([], [], []))
            continue
        spans = []
        for side, parts in ((a, a_bytes), (b, b_bytes)):
            ends = [sum(map(len, parts[:i + 1])) for i in range(len(parts))] if len(parts) < 900 else None
            if ends is None:
                ends, n = [], 0
                for part in parts:
                    n += len(part)
                    ends.append(n)
            spans.append(list(zip([0, *ends], ends, side)))
        links, start = [], 0
        for x, y, i in spans[0]:
            while spans[1][start][1] <= x:
                start += 1
            for u, v, j in spans[1][start:]:
                if u >= y:
                    break
                links.append((i, j))
        shared = sorted({y for _, y, _ in spans[0]} & {v for _, v, _ in spans[1]})
        groups = {end: ([], []) for end in shared}
        for side in (0, 1):
            ends = iter(shared)
            end = next(ends)
            for _, y, i in spans[side]:
                while y > end:
                    end = next(ends)
                groups[end][side].append(str(i))
        rows.append((links, [",".join(x) + "|" + ",".join(y) for x, y in groups.values()], (len(a), len(b))))
        texts_with.update(set(links))
    most = defaultdict(int)
    for (i, _), n in texts_with.items():
        most[i] = max(most[i], n)
    return [(*(size or (0, 0)), len(groups), len(links), sum(texts_with[x] == most[x[0]] for x in links),
             sum(texts_with[x] for x in links), ";".join(groups)) for links, groups, size in rows]


@pytest.mark.parametrize("sent_pairs", [alignment.SENT_PAIRS, 5])
def test_equals_plain_loops_over_whole_texts(spark, sent_pairs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best string").repartition(3)
    found = alignment.aligned(docs, A, B, sent_pairs=sent_pairs).orderBy("doc_id").collect()
    expected = by_hand(TEXTS)
    assert [tuple(r)[1:] for r in found] == expected
    assert expected[5][0] > 3 and expected[7][0] == 0 and expected[11][3] > 100


def test_long_texts_take_several_places_and_empty_tables_give_nothing(spark):
    assert spark.createDataFrame([], "doc_id long, text string").transform(lambda d: alignment.aligned(d, A, B)).count() == 0
    assert len(TEXTS[10].split()) > 3 * alignment.LANE_WORDS
