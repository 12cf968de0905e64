import os

import numpy as np
import pytest

from tokenledger.llm.token_counts import Spans, allocate, count_tokens

from .samples import SCHEMA, documents, odd_texts


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("rule", ["start", "most"])
def test_lines_share_out_the_tokens_of_the_whole_text(spark, rule):
    texts = [*odd_texts(7), "one\n\n\n  two\n", "é\n漢字😀\n\n", "\n\n\n\n"]
    spans = Spans(rank_file())
    got = {r["doc_id"]: r for r in count_tokens(documents(spark, texts), rank_file(), rule).collect()}
    for i, text in enumerate(texts):
        lines = [x.encode() for x in (text or "").splitlines(keepends=True)] if "\x0b" not in (text or "") else [text.encode()]
        ids = spans.encoding.encode_ordinary(text or "")
        expected, at = [0] * len(lines), 0
        for token in ids:
            size = len(spans.encoding.decode_single_token_bytes(token))
            owners = [k for k, line in enumerate(lines) for _ in line][at : at + size]
            expected[owners[0] if rule == "start" else max(sorted(set(owners)), key=owners.count)] += 1
            at += size
        assert (got[3 * i]["n_tokens"], got[3 * i]["line_tokens"]) == (len(ids), expected)


def test_allocation_rules():
    tokens, sections = np.array([2, 6, 9]), np.array([3, 7, 9])
    assert allocate(tokens, sections, "start").tolist() == [2, 1, 0]
    assert allocate(tokens, sections, "most").tolist() == [1, 1, 1]


def test_unknown_rule_and_empty_table(spark):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, ["a"]), rank_file(), "share")
    assert count_tokens(spark.createDataFrame([], SCHEMA), rank_file()).collect() == []
