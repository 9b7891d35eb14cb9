"""Reading a real landing folder with Spark's binary file source."""

import os
import tempfile

from alertscope.sources.alert_files import read_folder, scan_alert_files


def test_landing_folder(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir=spark.conf.get("spark.checkpoint.dir"))
    os.makedirs(os.path.join(folder, "archive"))
    # Mail bodies below are made up for the test, including the broken bytes.
    files = {
        "crlf alert.txt": b"[P2] Warn: slow\r\nnext\rline\r\n",
        "broken.txt": b"[P1] \xff\xfe bad bytes",
        "upper.TXT": b"[P1] upper case extension",
        "note.eml": b"[P1] not a text file",
        "archive/old.txt": b"[P1] already processed",
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    listing = read_folder(spark, folder)
    root = "file:" + folder.rstrip("/") + "/"
    got = {r["file_name"]: r["text"] for r in scan_alert_files(listing, root).collect()}
    assert got == {"crlf alert.txt": "[P2] Warn: slow\nnext\nline\n", "broken.txt": None}
