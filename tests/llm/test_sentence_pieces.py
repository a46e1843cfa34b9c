import os
import random

import numpy as np
import pytest
import sentencepiece

from tessera.llm import sentence_pieces
from tests.llm.test_byte_pairs import cases

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    return [*cases(), "▁a ▁", "<0x0A></s><unk>", "ab" * 50_000, "  x  ", "ﬁ Ａ", "﻿​x"]


def test_pieces_equal_those_of_each_whole_text(spark, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN_BYTES", 500)
    vocabulary, library = sentence_pieces.read_vocabulary(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id int, text string, offsets string").repartition(3, "doc_id")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts())
    for row in rows:
        text = row.text or ""
        assert row.tokens == library.encode(text, add_eos=True) and row.decoded == library.decode(row.tokens)
        source, places = text.encode(), row.offsets
        assert places[-1] == places[-2 if text else -1] == len(source) and len(places) == len(row.tokens) + 1
        for token, start, end in zip(row.tokens, places, places[1:]):
            piece = bytes([int(library.id_to_piece(token)[3:5], 16)]) if library.is_byte(token) else library.id_to_piece(token).encode()
            spelt = source[start:end].replace(b" ", "▁".encode())
            # Only the space in front of a text has no byte of its own.
            assert token == library.eos_id() or spelt == piece or start == 0 and "▁".encode() + spelt == piece


def test_character_map_agrees_with_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = dict(sentence_pieces._fields(library.serialized_normalizer_spec()))
    vocabulary = sentence_pieces.Vocabulary(b"", spec[sentence_pieces.CHARACTER_MAP], True, True)
    characters = sentence_pieces.CharacterMap(vocabulary.character_map)
    rng = random.Random(1)
    alphabet = ["a", "b ", " ", "  ", "\t", "\n", "ﬁ", "Ａ", "　", "㍿", "é", "ｶﾞ", "漢", "​", "😀", "½", "\x01", "ß"]
    for text in ["", " ", "   ", *("".join(rng.choices(alphabet, k=rng.randrange(1, 30))) for _ in range(2000))]:
        marked, source = sentence_pieces.normalise(np.frombuffer(text.encode(), np.uint8), vocabulary, characters)
        want, places = library.normalize(text, with_offsets=True)
        found = marked.tobytes().decode()
        assert found == want, text
        starts = np.cumsum([0, *(len(c.encode()) for c in found)])
        # The space in front of a text stands for nothing in it, so its place is a matter of taste.
        assert [len(text.encode()[: source[i]].decode()) for i in starts[1:]] == places[1:], text


def test_empty_table(spark):
    vocabulary = sentence_pieces.read_vocabulary(PATH)
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert sentence_pieces.decode(sentence_pieces.encode(docs, vocabulary), vocabulary).count() == 0


def test_other_vocabularies_are_refused(tmp_path):
    with open(PATH, "rb") as file:
        content = file.read()
    changed = tmp_path / "other_kind.model"
    trainer = bytes([sentence_pieces.TRAINER << 3 | 2, 2, sentence_pieces.MODEL_TYPE << 3, 1])
    changed.write_bytes(content + trainer)
    with pytest.raises(ValueError):
        sentence_pieces.read_vocabulary(str(changed))
