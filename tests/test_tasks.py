import subprocess
import sys
from pathlib import Path

from forgepulse.tasks import ship_library


def test_library_is_importable_from_shipped_zip_in_isolation(spark):
    ship_library(spark)
    ship_library(spark)
    (zip_path,) = Path(spark.conf.get("spark.checkpoint.dir")).glob("library-*.zip")
    code = "import sys; sys.path.insert(0, sys.argv[1]); import forgepulse.errors as m; print(m)"
    output = subprocess.check_output([sys.executable, "-Ic", code, zip_path], text=True)
    assert str(zip_path) in output
