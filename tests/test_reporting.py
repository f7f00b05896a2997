"""The reporting model, and the study and hourly estimates from landed archives."""

import datetime as dt
import io
import zipfile
from raintap.plans.hourly import hourly_line_validations
from tests.conftest import rows
from tests.helpers import PUBLISHED

FACTS = "JOUR\tCODE_STIF_TRNS\tCODE_STIF_RES\tCODE_STIF_LIGNE\tLIBELLE_LIGNE\tCATEGORIE_TITRE\tNB_VALD\n"


def _landed(spark, *archives):
    listing = []
    for i, members in enumerate(archives):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for name, text in members.items():
                zf.writestr(name, text)
        listing.append((f"landing/a{i}", PUBLISHED, len(buf.getvalue()), buf.getvalue()))
    return spark.createDataFrame(listing, "path string, modification_time timestamp, length long, content binary")


def test_hourly_estimates_join_profiles_to_the_facts_of_their_archive(spark, scratch):
    profile = "jour;CODE_STIF_LIGNE;CAT_JOUR;TRNC_HORR_60;POURC_VALIDATIONS\n"
    got = hourly_line_validations(_landed(
        spark,
        {"2019/2019_T1_NB_SURFACE.txt": FACTS + "04/03/2019\t1\t2\t001\tBus\tA\t30\n" * 2 + "04/03/19\t1\t2\t001\tBus\tB\t40\n"
         + "bad\t1\t2\t001\tBus\tB\t40\n",
         "2019/2019_T1_PROFIL_SURFACE.txt": profile + "04/03/2019;001;X;8H-9H;12,5\n04/03/2019;001;X;9H-10H;n/a\n"
         "05/03/2019;001;X;8H-9H;50\nbad;001;X;8H-9H;50\ntoo;short\n"},
        {"2020_T1_PROFIL_SURFACE.txt": profile + "04/03/2019;001;X;8H-9H;100\n"}), f"{scratch}/bound")
    day, a, b = dt.date(2019, 3, 4), "2019/2019_T1_PROFIL_SURFACE.txt", "2020_T1_PROFIL_SURFACE.txt"
    assert rows(got) == [
        ("landing/a0", a, 2, day, "001", "8H-9H", 0.125, 12.5), ("landing/a0", a, 3, day, "001", "9H-10H", None, None),
        ("landing/a0", a, 4, dt.date(2019, 3, 5), "001", "8H-9H", 0.5, None), ("landing/a0", a, 5, None, "001", "8H-9H", 0.5, None),
        ("landing/a1", b, 2, day, "001", "8H-9H", 1.0, None)]
