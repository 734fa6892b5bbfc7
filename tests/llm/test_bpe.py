import hashlib
import os
import random

from tokenizers import Tokenizer

from tests.llm.texts import documents, varied_texts
from ticketlens.llm.bpe import BytePairCodec, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(2)
    letters = "aabcdeeeoinst  \n\t'éß漢字🎉<|>0123456789.,!"
    odd = ["<|endoftext|>", "a<|endoftext|><|endoftext|> b<|endoftext|", "\u0000‍�", "aaaa" * 3000, " " * 500 + "x", "don't we'll I'VE"]
    return odd + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)] + ["".join(rng.choices("abno", k=4000))]


def test_ids_equal_the_tokenizers_library():
    library, codec = Tokenizer.from_file(PATH), BytePairCodec(open(PATH, encoding="utf-8").read())
    for text in [t or "" for t in varied_texts(8)] + odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_table_of_documents(spark):
    texts, library = [*varied_texts(9), *odd_texts()[:4]], Tokenizer.from_file(PATH)
    found = {r.doc_id: r for r in encode_documents(documents(spark, texts), PATH).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids and found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(documents(spark, []), PATH).count() == 0
