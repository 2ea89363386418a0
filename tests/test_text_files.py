"""Link graphs from text files, and the lines that cannot be split."""

from graphloom.plans import link_graph, social_graph
from graphloom.sources.lines import read_lines


def test_lines_are_numbered_in_file_order(spark, tmp_path):
    # Spark reads the larger file first.
    files = {"a.txt": ["first\tA", "", "no tab"], "b.txt": [f"{i}\tname {i}" for i in range(5000)], "c.txt": ["last\tC"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = [tuple(r) for r in read_lines(spark, str(tmp_path)).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate([line for lines in files.values() for line in lines], 1))


def test_rank_job_from_text_files(spark, tmp_path):
    (tmp_path / "articles").write_text("1\tOne\n2\tTwo\n3\tThree\n2\tSecond title\nno tab here\n")
    (tmp_path / "links").write_text("1\t2\n3\t2\n2\t1\n\n")
    lg = link_graph.LinkGraph.from_text(spark, str(tmp_path / "articles"), str(tmp_path / "links"))
    got = link_graph.run_link_rank_job(spark, lg, str(tmp_path / "sweep"), str(tmp_path / "bad"))
    assert [(r["id"], r["title"]) for r in got.top.orderBy("position").collect()] == [("2", "Two"), ("1", "One"), ("3", "Three")]
    bad = spark.read.parquet(str(tmp_path / "bad")).orderBy("file").collect()
    assert [tuple(r) for r in bad] == [("article_lines", 5, "no tab here"), ("link_lines", 4, "")]
    assert tuple(got.stats.first()) == (1, 4)


def test_set_aside_lines_and_edges_are_delivered(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    whole = spark.read.parquet(f"{folder}/link_lines.parquet").count()
    rows = link_graph.read_link_lines(spark, folder, str(tmp_path / "bad")).count()
    assert rows + spark.read.parquet(str(tmp_path / "bad")).count() == whole
    social_graph.social_graph_show_job(spark, folder, str(tmp_path / "edges"))
    edges = spark.read.parquet(str(tmp_path / "edges"))
    assert edges.columns == ["src", "dst", "relationship"]
    assert edges.count() == spark.read.parquet(f"{folder}/member_links.parquet").count()


def test_text_files_are_ranked_by_number(spark, tmp_path, monkeypatch):
    (tmp_path / "articles").write_text("a\tA\nb\tB\n")
    (tmp_path / "links").write_text("a\tb\na\tb\nb\tmissing\n")
    kinds = []
    plain = link_graph.ranking.pagerank_scores

    def watched(graph, *rest):
        kinds.extend(dict(graph.edges.select("src", "dst").dtypes).values())
        return plain(graph, *rest)

    monkeypatch.setattr(link_graph.ranking, "pagerank_scores", watched)
    rows = link_graph.rank_text_files(spark, f"{tmp_path}/articles", f"{tmp_path}/links", max_iter=1).collect()
    assert {(r["id"], r["title"], r["in_degree"], r["out_degree"]) for r in rows} == {("a", "A", 0, 2), ("b", "B", 2, 0)}
    assert kinds == ["bigint", "bigint"]
