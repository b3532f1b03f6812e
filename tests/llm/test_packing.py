import os
import random
import zlib
from array import array

from orderlens.llm.packing import WordEncoder, pack_documents, packed_sequences, packing_plan


def test_word_encoder_matches_the_tokenizer(tokenizers):
    encoder = WordEncoder(os.path.join(tokenizers, "word_bpe_49k.json"))
    texts = ["", " ", ".", "It's a TEST, isn't it? 'S", "a\nb\t c  .", "İ Å ΣΣ é, über.", "x" * 3000, "<|endoftext|> 12.5%"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_places_every_piece_once_and_overfills_nothing():
    random.seed(4)
    histogram = {random.randint(1, 45): random.randint(1, 30) for _ in range(60)}
    places, fill = {}, {}
    for length, first, last, copies, sequence, offset in packing_plan(histogram, 100):
        for number in range(first, last + 1):
            turn, slot = divmod(number - first, copies)
            assert places.setdefault((length, number), (sequence + turn, offset + slot * length))
            fill.setdefault(sequence + turn, []).append((offset + slot * length, length))
    assert len(places) == sum(histogram.values())
    for pieces in fill.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    total = sum(n * c for n, c in histogram.items())
    assert len(fill) <= -(-total // 100) + 1


def test_documents_are_cut_and_packed(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 100), (5, "word " * 100), (6, "one two three")]
    got = pack_documents(documents(rows), path, capacity=40).toPandas()
    encoder = WordEncoder(path)
    for doc_id, text in rows:
        (tokens,) = encoder.encode([text or ""])
        ids = [*tokens.tolist(), 0]
        pieces = got[got.doc_id == doc_id].sort_values("piece")
        assert pieces.length.sum() == len(ids)
        for piece in pieces.itertuples():
            part = array("I", ids[piece.start : piece.start + piece.length])
            assert piece.start == 40 * piece.piece
            assert bytes(piece.ids) == part.tobytes()
    ordered = got.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 40


def test_packed_sequences_have_the_checksums_of_their_ids(spark, documents, tokenizers, tmp_path):
    documents([(1, "one two three"), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    (tokens,) = WordEncoder(os.path.join(tokenizers, "word_bpe_49k.json")).encode(["one two three"])
    got = {r.doc_id: r.ids_crc32 for r in packed_sequences(spark, str(tmp_path)).collect()}
    assert got == {1: zlib.crc32(array("I", [*tokens.tolist(), 0]).tobytes()), 2: zlib.crc32(bytes(4))}


def test_no_documents_give_no_pieces(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    assert pack_documents(documents([]), path).count() == 0
