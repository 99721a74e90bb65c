"""Line numbers of export files that several tasks read in splits."""

from aircal.sources.exports import read_export_files


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    files = {"a.csv": [f"{i};" + "x" * (i % 90) for i in range(3000)], "b.csv": ["datetime;no", "", "\r", "last"], "c.csv": ["one"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n" * (name != "b.csv"), newline="")
    settings = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        found = read_export_files(spark, str(tmp_path)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    wanted = {(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)}
    assert {(r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in found} == wanted and len(found) == len(wanted)
