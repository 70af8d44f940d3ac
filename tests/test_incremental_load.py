"""The hourly load in parts: nothing that lands between two runs is lost."""

import datetime as dt
import json
import os

from issuelake.plans.store import Landing
from issuelake.plans.sync import run_groups
from issuelake.sources.landed import LANDED_SCHEMAS


class Landed:
    """A folder of landed tables whose payload files the test makes up, one by one."""

    def __init__(self, spark, data_dir, folder):
        self.spark, self.root = spark, str(folder)
        os.makedirs(f"{self.root}/issue_payloads")
        for name in ("changelog_pages", "field_defs", "project_list", "status_list"):
            os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), f"{self.root}/{name}.parquet")
        self.project = Landing(spark, self.root).projects.where("instance_id = 1 AND is_enabled").orderBy("project_id").first()

    def land(self, name, at, *issues):
        """One file of (id, update time, summary, ids of its change-log entries) landed at ``at``."""
        rows = []
        for line, (issue, updated, summary, entries) in enumerate(issues, 1):
            fields = {"project": {"id": self.project.project_id, "key": self.project.project_key}, "summary": summary,
                      "created": "2026-01-01T00:00:00.000+0900", "updated": f"{updated:%Y-%m-%dT%H:%M:%S}.000+0900"}
            if summary == "rejected":
                del fields["created"]
            log = [{"id": e, "created": "2026-01-02T00:00:00.000+0900", "items": [{"field": "summary", "fromString": "a", "toString": e}]} for e in entries]
            document = {"id": issue, "key": f"{self.project.project_key}-{issue}", "fields": fields, "changelog": {"total": len(log), "histories": log}}
            rows.append((1, self.project.project_key, name, line, at, json.dumps(document)))
        table = self.spark.createDataFrame(rows, LANDED_SCHEMAS["issue_payloads"]).toPandas()
        path = f"{self.root}/issue_payloads/{name}.parquet"
        table.astype({"instance_id": "int32", "line_no": "int32", "landed_at": "datetime64[us]"}).to_parquet(path, index=False)
        return path


def test_runs_are_measured_from_their_first_row(spark):
    at = [dt.datetime(2026, 1, 1, 5, m) for m in (0, 10, 20, 30, 50)]
    df = spark.createDataFrame([(1, t) for t in at], "instance_id int, run_at timestamp_ntz")
    got = run_groups(df).orderBy("run_at").collect()
    assert [r.run_no for r in got] == [1, 1, 2, 2, 3] and got[3].run_start == at[2]
