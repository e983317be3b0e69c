"""Results folders of an earlier run, written as plain files made up for the test."""

from textclf.sources.predictions import read_results_folder


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_every_file_counts_and_names_come_from_folders(spark, tmp_path):
    write(tmp_path / "NB" / "a.csv", "label,prediction\n0.0,1.0\n7.0,0.0\n")
    write(tmp_path / "NB" / "b.csv", "label,prediction\n0.0,1.0\n")
    write(tmp_path / "NB" / "CV_3" / "part.csv", 'class,label,prediction\n"wheat, ""soft""\nand hard",0.0,0.0\nacorn,0.0,2.0\n')
    write(tmp_path / "NB" / "CV_10" / "x.csv", 'class,label,prediction\n" tin ",1.0,1.0\n"",2.0,1.0\n')
    write(tmp_path / "my trees" / "y.csv", "label,prediction\n1.0,1.0\n")
    write(tmp_path / "my trees" / "CV_0" / "z.csv", "class,label,prediction\n")
    found = sorted(map(tuple, read_results_folder(spark, str(tmp_path)).collect()), key=repr)
    assert found == sorted([
        ("NB", None, "acorn", 0.0, 1.0), ("NB", None, "acorn", 0.0, 1.0), ("NB", None, None, 7.0, 0.0),
        ("NB", 3, 'wheat, "soft"\nand hard', 0.0, 0.0), ("NB", 3, "acorn", 0.0, 2.0),
        ("NB", 10, " tin ", 1.0, 1.0), ("NB", 10, "", 2.0, 1.0), ("my trees", None, None, 1.0, 1.0)], key=repr)
