"""Tests for CSV sources. All files are synthetic; some are intentionally malformed."""

import random
import zipfile
from collections import defaultdict

import pytest

from ridemill.functions.names import generic_name
from ridemill.sources.archives import unpack_archives
from ridemill.sources.files import list_files
from tests import brute_force
from tests.helpers import collect_records, write_files, make_zip

FILES = {
    "plain.csv": b"Date,Booking ID,Ride Distance\n2024-01-01,a,1\n2024-01-01,a,1\n2024-01-02,NA,\n",
    "reordered [1] 100%.csv": b"Ride Distance,Date\r\n\r\n2,2024-01-03\r\n3\r\n4,x,extra\r\n5,,",
    "_marked.csv": '\ufeff"Date",Pickup Location\nd," Bogotá, ""old""\r\ntown "'.encode(),
    "latin.csv": "Pickup Location,Peaje (Señal)\nÃ©,ok\nBogotá,2\n".encode("latin-1"),
    "latin_marked.csv": b"\xef\xbb\xbfDate\n\xff\n",
    "names.csv": b'\n\nRide Distance ,date,Date,,File Path,Tip %,a.b\n1,2,3,4,5,6,7\n \n""\n',
    "stray.csv": b'Booking ID,Vehicle Type\n5" rims,van\nnext,"a"b\n',
    "short_repeats.csv": b'Date,Time\nd\nd,\nd,NA\n"d",""\nd, \n',
    "header_only.csv": b"Date,Time",
    "empty.csv": b"",
    "depot=1/late/deep.csv": b"BOOKING-ID,Zeta,Alpha\nb,z,a\nc,null,\n",
    "ignored.CSV": b"Date\nno\n",
    "ignored.csv.bak": b"Date\nno\n",
}
CSV_FILES = {path: content for path, content in FILES.items() if path.endswith(".csv")}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("landing"), FILES)


def expected_records(
    files: dict, normalize_name, source_column: str = "file_path"
) -> list[dict]:
    return [
        defaultdict(lambda: None, record | {source_column: path})
        for path, content in files.items()
        for record in brute_force.parse_csv_records(content, normalize_name)
    ]


def test_list_files_recurses_into_nested_directories(spark, tmp_path):
    paths = ["a.csv", "_b/.c.csv", "d.csv/e/f.csv", "g/h/i/j.csv", "g/h/i/k/l/m.csv"]
    input_dir = write_files(
        tmp_path, {**dict.fromkeys(paths, b"12"), "g/h/i/n.txt": b""}
    )
    files_df = list_files(spark, input_dir, ".csv", recursive=True).select(
        "file_path", "size_bytes"
    )
    assert sorted(files_df.collect()) == sorted((path, 2) for path in paths)


def generate_random_csv(seed: int) -> bytes:
    """Generate a CSV whose quoted fields contain line breaks and text resembling other records."""
    rng = random.Random(seed)
    fragments = ["\n", "\r\n", "\n\n", ",", '""', 'x,""y"",z\n', "é", "word " * 9]

    def generate_field() -> str:
        quoted = '"' + "".join(rng.choices(fragments, k=rng.randrange(9))) + '"'
        return rng.choice([quoted, quoted, "", "plain", "ñandú", '5" rims'])

    rows = [
        ",".join(generate_field() for _ in range(rng.randint(1, 4))) for _ in range(120)
    ]
    text = "\n" * rng.randrange(30) + "a,b,c\n" + rng.choice(["\n", "\r\n"]).join(rows)
    return text.encode() + (b"\n\xe9" if seed % 3 == 0 else b"")


def test_archive_split_across_tasks_extracts_each_member_once(spark, tmp_path):
    members = {f"{n}.csv": b"a\n%d\n" % n for n in range(25)}
    archives_df = list_files(
        spark, write_files(tmp_path, {"big.zip": make_zip(members)}), ".zip", False
    )
    unpacked = collect_records(
        unpack_archives(archives_df, ".csv", share_bytes=300).members
    )
    assert sorted(row["member_name"] for row in unpacked) == sorted(members)
