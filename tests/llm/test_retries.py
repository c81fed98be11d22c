"""Results are unchanged when tasks fail after emitting their rows and are retried."""

import pytest
from pyspark import TaskContext

from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.packing import pack
from tallyhouse.llm.secrets import scan_secrets
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeats
from tests.llm.samples import documents, random_text
from tests.support import assert_same_rows, collect_rows


def sequence_fills(docs):
    packed_df = pack(docs.selectExpr("doc_id % 3 + 3 AS length"), capacity=8)
    return packed_df.groupBy("sequence_id").sum("length").drop("sequence_id")


@pytest.mark.parametrize(
    "operator",
    [dedup_lines, remove_repeats, near_duplicates, scan_secrets, sequence_fills],
)
def test_retried_input_tasks_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    # The hex keys are fake test data.
    rows = [
        (n, f"menu\n{random_text(n % 25, 40)} {n % 6:016x}", "en", f"site{n % 4}")
        for n in range(30)
    ]
    docs = documents(spark, rows).select("doc_id", "text", "source")
    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)),
        collect_rows(operator(docs)),
    )
