"""How much of a table of texts a Python worker gets at once."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boldframe.llm.batches import SENT_BYTES, SENT_BYTES_CONF
from boldframe.llm.gap_packing import TOKENIZER, token_pieces
from boldframe.llm.jaccard_join import link_similar
from boldframe.llm.line_index import drop_frequent_lines

OPERATORS = [drop_frequent_lines, link_similar, lambda docs: token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))]


@pytest.fixture
def session(spark):
    before = spark.conf.get(SENT_BYTES_CONF, None)
    spark.conf.unset(SENT_BYTES_CONF)
    yield spark
    spark.conf.unset(SENT_BYTES_CONF)
    if before is not None:
        spark.conf.set(SENT_BYTES_CONF, before)


@pytest.mark.parametrize("operator", OPERATORS, ids=["lines", "similar", "tokens"])
def test_long_texts_reach_workers_in_small_batches(session, operator):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes], "rows": [batch.num_rows]})

    operator(session.createDataFrame([(1, "a text")], "doc_id long, text string"))
    long = session.range(0, 200, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    found = long.mapInArrow(sizes, "bytes long, rows long").collect()
    assert sum(row.rows for row in found) == 200
    assert max(row.bytes for row in found) <= SENT_BYTES + 200_000


def test_a_setting_of_the_session_stays(session):
    session.conf.set(SENT_BYTES_CONF, "1m")
    drop_frequent_lines(session.createDataFrame([(1, "a text")], "doc_id long, text string"))
    assert session.conf.get(SENT_BYTES_CONF) == "1m"
