"""The tokenization automaton against the tokenizer library, on made-up merges and texts."""

from __future__ import annotations

import json
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricepulse.llm.bpe_automaton import AutomatonEncoder, compile_automaton, encode_and_decode
from pricepulse.llm.chunked_bpe import byte_symbols
from pricepulse.llm.queries import default_tokenizer_json


def made_up_tokenizer(rng: random.Random, letters: str, merges: int) -> str:
    """A byte-level BPE file with random merges over a few letters."""
    symbols = list(byte_symbols().values())
    tokens, pairs = [*letters, "Ġ"], []
    while len(pairs) < merges:
        left, right = rng.choice(tokens), rng.choice(tokens)
        if left + right not in tokens:
            tokens.append(left + right)
            pairs.append([left, right])
    vocabulary = {t: i for i, t in enumerate(symbols + tokens[len(letters) + 1 :])}
    content = json.loads(default_tokenizer_json())
    content["model"] |= {"vocab": vocabulary, "merges": pairs}
    content["added_tokens"] = [content["added_tokens"][0] | {"id": len(vocabulary)}]
    return json.dumps(content)


def test_equals_the_library_on_random_merges():
    rng = random.Random(5)
    for letters, merges in (("a", 3), ("ab", 12), ("ab", 60), ("abc", 150)):
        for _ in range(6):
            tokenizer_json = made_up_tokenizer(rng, letters, merges)
            library = Tokenizer.from_str(tokenizer_json)
            texts = ["".join(rng.choice(letters + " ") for _ in range(rng.randint(0, 40))) for _ in range(150)]
            ids, counts = AutomatonEncoder(compile_automaton(tokenizer_json), tokenizer_json).encode(pa.array(texts))
            found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
            assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_any_characters_equal_the_library():
    tokenizer_json = default_tokenizer_json()
    library = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(11)
    kinds = ["abcéßñ", "019½²", ".,;!?$%-_", "'", "\n\t\x0b\x1c\x85\xa0", "".join(map(chr, range(0x20, 0x560))), " "]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(0, 30))) for _ in range(5_000)]
    ids, counts = AutomatonEncoder(compile_automaton(tokenizer_json), tokenizer_json).encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_memory_does_not_grow_with_the_words_looked_up_at_once():
    automaton = compile_automaton(default_tokenizer_json())
    word = np.frombuffer(b" passage", np.uint8)
    tracemalloc.start()
    automaton.words(np.tile(word, 250_000), np.full(250_000, len(word)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50e6  # for 2 MB of words


def test_encodes_and_decodes_whole_texts(spark):
    tokenizer_json = default_tokenizer_json()
    library = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(7)
    signs = ["it's", "WE'LL", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "漢字", "🎉", "12", "!?", "<|endoftext|>", "\x00", "꟎", "token"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "a" * 20_000, "word " * 5_000, " ", "x  <|endoftext|>  y"]
    docs = spark.createDataFrame([(i or None, t, 3) for i, t in enumerate(texts)] + [(5, texts[5], 3)], "doc_id long, text string, ids int")
    rows = encode_and_decode(docs, tokenizer_json).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row["doc_id"] or 0] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want, text[:99]
        assert row["n_tokens"] == len(want) and row["decoded"].decode() == library.decode(want, skip_special_tokens=False)
    assert encode_and_decode(docs.limit(0), tokenizer_json).count() == 0


def test_decodes_cut_characters_as_the_library():
    tokenizer_json = default_tokenizer_json()
    library, automaton = Tokenizer.from_str(tokenizer_json), compile_automaton(tokenizer_json)
    rng = np.random.default_rng(1)
    for _ in range(200):
        ids = rng.integers(0, 256, 6)
        assert automaton.decode(ids).decode() == library.decode(ids.tolist(), skip_special_tokens=False)
