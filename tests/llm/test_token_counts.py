from __future__ import annotations

import os

from tokenizers import Tokenizer

from cartwright.llm.token_counts import count_tokens


def test_counts_match_the_library(spark, odd_documents, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    texts = [*odd_texts, "<|endoftext|>and <|startoftext|> don't", "a\x1cb c​d　e", "İSTANBUL ﬁne ½", "<|endof text|>"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    for r in count_tokens(table, definition).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), text[:40]
    assert count_tokens(odd_documents, definition).count() == odd_documents.count()
    assert count_tokens(table.limit(0), definition).count() == 0
