"""Published tables: the newest version is read, and jobs can run again into one folder."""

import os

from encore.plans.users import save_schedules
from encore.sources.versions import new_version, publish, read_published


def test_newest_version_is_read(spark, tmp_path):
    for n in range(4):
        publish(spark, str(tmp_path), new_version(), {"t": spark.range(n, n + 1)})
        assert read_published(spark, str(tmp_path), "t").first().id == n


def test_saves_can_run_again_into_the_same_folder(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    first = save_schedules(spark, tables, str(tmp_path)).count()
    saved = read_published(spark, str(tmp_path), "user_schedules").count()
    assert save_schedules(spark, tables, str(tmp_path)).count() == first
    assert read_published(spark, str(tmp_path), "user_schedules").count() == saved
