import pytest
from pyspark.errors import AnalysisException

from shelfline.llm import warc
from shelfline.llm.cli import QUERIES, main
from tests.llm.corpus import make_data_dir, make_corpus_df, prose


@pytest.mark.parametrize(
    "command",
    [[], ["deduplicate-archives"], *[[name] for name in QUERIES]],
    ids=" ".join,
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert (
        exc_info.value.code == 0 and "usage: shelfline.llm" in capsys.readouterr().out
    )


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, [(1, prose(1)), (2, None)])
    output_dir = str(tmp_path / "verdicts")
    command = ["judge-quality", "--input", data_dir, "--output", output_dir]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert dict(spark.read.parquet(output_dir).select("doc_id", "kept").collect()) == {
        1: True,
        2: False,
    }


def test_deduplicates_archives_into_new_directory(spark, tmp_path):
    input_dir = str(tmp_path / "crawl")
    output_dir = str(tmp_path / "once")
    warc.write_pages(
        make_corpus_df(spark, [(1, None, prose(0)), (2, None, prose(0))], "pages"),
        input_dir,
    )
    main(["deduplicate-archives", "--input", input_dir, "--output", output_dir])
    record_types_df = warc.read_headers(spark, output_dir).select(
        "page_id", "record_type"
    )
    assert dict(record_types_df.collect()) == {1: "response", 2: "revisit"}
