"""Test running jobs and queries through the CLI."""

import pytest

from tallyloom.cli import build_parser, main
from tallyloom.jobs.catalog import JOBS
from tallyloom.plans.catalog import QUERIES
from tests.support import assert_rows, write_lines


@pytest.fixture
def graph_files(tmp_path):
    people_path = write_lines(
        tmp_path / "people.csv", "id,age", "a,10", "b,20", "c,70", "d,"
    )
    edges = ["a,b,friend", "b,a,friend", "b,c,parent", "d,c,", "a,stranger,follows"]
    return [
        people_path,
        write_lines(tmp_path / "relations.csv", "src,dst,relation", *edges),
    ]


def test_every_command_supports_help(capsys):
    parser = build_parser()
    for command, functions in (("job", JOBS), ("query", QUERIES)):
        for names in [[], *([function.__name__] for function in functions)]:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, *names, "--help"])
    assert "--files-per-batch" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    assert parse(
        "job cluster_posts in out --cluster-counts 3 5".split()
    ).cluster_counts == [3, 5]
    assert parse("job export_lanes in out --replace".split()).replace is True
    assert parse("job recommend_books in out --penalty 0.5".split()).penalty == 0.5


def test_graph_job_outputs_top_ranked_vertices(spark, graph_files, tmp_path, capsys):
    main(["job", "analyze_people", *graph_files, str(tmp_path), "--top", "1"])
    assert "top_by_pagerank" in capsys.readouterr().out
    # After five iterations b scores 0.508 and c 0.494, although c has the higher in-degree.
    for name, top_id in (("top_by_pagerank", "b"), ("top_by_in_degree", "c")):
        assert_rows(
            spark.read.parquet(str(tmp_path / name)).select("place", "id"),
            [(1, top_id)],
        )


def test_subgraph_keeps_all_vertices(spark, graph_files, tmp_path):
    main(
        [
            "job",
            "cut_out_person",
            *graph_files,
            str(tmp_path),
            "--person",
            "d",
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "vertices")).count() == 4
    assert_rows(spark.read.parquet(str(tmp_path / "edges")), [("d", "d", "c", None, 1)])


def test_predicates_select_path_sources_and_targets(spark, graph_files, tmp_path):
    endpoint_args = ["--sources", "age < 18", "--targets", "age > 65"]
    main(["job", "connect_people", *graph_files, str(tmp_path), *endpoint_args])
    paths_df = spark.read.parquet(str(tmp_path / "paths")).drop("path")
    assert_rows(paths_df, [("a", "c", 2, [("a", 10), ("b", 20), ("c", 70)])])


@pytest.mark.usefixtures("spark")
def test_files_per_batch_option_sets_micro_batch_size(tmp_path, capsys):
    for name in ("1.txt", "2.txt"):
        write_lines(tmp_path / "in" / name, "word")
    main(
        [
            "job",
            "count_words",
            str(tmp_path / "in"),
            str(tmp_path),
            "--files-per-batch",
            "2",
        ]
    )
    assert "|word|         2|" in capsys.readouterr().out
    assert len(list((tmp_path / "counts").iterdir())) == 1


def test_query_accepts_parameters_and_writes_output(spark, small_tables, tmp_path):
    output = str(tmp_path / "pairs")
    main(
        [
            "query",
            "busiest_relation_pairs",
            small_tables,
            "--count",
            "2",
            "--output",
            output,
        ]
    )
    assert_rows(spark.read.parquet(output).select("place"), [(1,), (2,)])
