"""Rules the library's own source keeps, checked on the source text."""

import pathlib
import re

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "tallyframe"
# the llm subpackage works on text in Arrow batches and keeps rules of its own
SOURCES = sorted(p for p in LIBRARY.rglob("*.py") if "llm" not in p.relative_to(LIBRARY).parts)


def test_no_row_at_a_time_paths():
    banned = [r"\.rdd\b", r"\budf\(", r"pandas_udf", r"localCheckpoint", r"toPandas", r"mapPartitions"]
    for path in SOURCES:
        text = path.read_text()
        for pattern in banned:
            assert not re.search(pattern, text), (path, pattern)


def test_driver_side_reads_are_single_values():
    # the only rows brought to the driver are single scalars (a batch number,
    # a segment count, what a round changed)
    allowed = {"jobs.py", "sequence.py", "links.py"}
    for path in SOURCES:
        text = path.read_text()
        if re.search(r"\.(collect|take|toLocalIterator)\(", text):
            raise AssertionError(f"{path} brings rows to the driver")
        if ".first()" in text:
            assert path.name in allowed, path


def test_output_is_replaced_only_on_request():
    # writers pick their save mode through write_mode(replace); only a stream
    # micro-batch rewrites its own batch folder unconditionally
    for path in SOURCES:
        text = path.read_text()
        hard = len(re.findall(r'mode\("overwrite"\)', text))
        if path.name == "jobs.py" and path.parent.name == "streaming":
            assert hard == 1, path
        else:
            assert hard == 0, path
