"""Test the exact corpus jobs against their reference SQL queries."""

import duckdb
import pyarrow.parquet as pq
import pytest

from clickloom.llm import jobs, jobs_sql
from tests.llm.support import families, generate_text
from tests.support import make_arrow_table, bag

REFERENCE_SQL = {
    jobs.line_dedup: jobs_sql.DEDUPLICATED_LINES_SQL,
    jobs.decontamination: jobs_sql.BENCHMARK_HITS_SQL,
    jobs.jaccard_components: jobs_sql.JACCARD_COMPONENTS_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    line = generate_text(7, 5)
    line_variants = [
        line,
        "",
        f"é{line}",
        f"{line}🙂",
        line[:20] + line[21:],
        f"#{line[1:]}",
        f"##{line[2:]}",
        " ",
    ]
    documents = enumerate([*(text for _, text in families()), "\n".join(line_variants)])
    items = [
        (10, generate_text(2, 15)),
        (9, generate_text(2, 11).upper()),
        (None, "Two, one!"),
        (3, None),
        (4, "..."),
    ]
    pq.write_table(
        make_arrow_table(documents, "doc_id bigint, text string"),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(items, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(request, spark, job, tables):
    data_dir = request.getfixturevalue(tables)
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    expected = conn.sql(REFERENCE_SQL[job]).to_arrow_table()
    result = job(spark, data_dir).toArrow()
    assert result.column_names == expected.column_names
    assert bag(result) == bag(expected)
