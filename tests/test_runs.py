"""Landing, curation from landed CSV, archiving and the scheduled run."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from lumenpost.operators.curate import curate_posts, curated_schema
from lumenpost.plans import runs as R
from lumenpost.schemas import TABLE_COLUMNS
from lumenpost.session import new_work_dir
from lumenpost.sources.files import FileSystem
from lumenpost.sources.landed import  read_table
from lumenpost.sources.sinks import DATE_KEYS, read_partitioned, write_snapshot


def _payload(uid, username, business, posts):
    """A made-up profile document in the stored fetch shape."""
    edges = []
    for p in posts:
        node = {
            "shortcode": p["code"], "is_video": p["video"], "has_audio": True,
            "video_view_count": p["views"], "edge_media_to_comment": {"count": p["comments"]},
            "edge_liked_by": {"count": p["likes"]}, "taken_at_timestamp": p["ts"],
            "edge_media_to_tagged_user": {"edges": []},
            "edge_media_to_caption": {"edges": [{"node": {"text": p.get("caption", "hi #a #b")}}]},
        }
        edges.append({"node": node})
    user = {
        "id": str(uid), "username": username, "full_name": "", "external_url": None,
        "edge_followed_by": {"count": 10}, "edge_follow": {"count": 1}, "is_private": False,
        "is_verified": False, "profile_pic_url": "https://pics.test/x", "country_block": False,
        "is_business_account": business, "business_category_name": "Shop" if business else None,
        "business_phone_number": "05550001" if business else None,
        "edge_owner_to_timeline_media": {"count": 99, "edges": edges},
    }
    return json.dumps({"graphql": {"user": user}})


def test_ad_hoc_sql_filter(spark, small):
    from lumenpost.plans import sql as S
    rows = S.ad_hoc_sql_filter(spark, small).collect()
    assert rows
    assert all(r.like_rate >= 10 and r.view_count > 0 for r in rows)
    custom = S.ad_hoc_sql_filter(spark, small, "SELECT count(*) AS n FROM posts WHERE NOT video").first().n
    assert custom == S.curated_views(spark, small)["posts"].where("NOT video").count()


def test_object_store_settings():
    from lumenpost.sources.sinks import object_store_settings
    conf = object_store_settings("https://store.test", path_style=True)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "https://store.test"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.impl"].endswith("S3AFileSystem")
    assert not any("secret" in k.lower() or "access.key" in k.lower() for k in conf)


def _counts(report):
    return {r.table_name: (r.rows, r.archived_files) for r in report.collect()}


def _curated_total(spark, work, table):
    return spark.read.schema(curated_schema(spark, table)).parquet(f"{work}/l1/{table}").count()


def test_file_landing_during_a_run_waits_for_the_next(spark, tiny, monkeypatch):
    work = new_work_dir(spark, "test-late")
    late = _late_users(spark, tiny)
    curate = R.curate_landed

    def curate_then_land(spark, l0, l1, run_id):
        paths = curate(spark, l0, l1, run_id)
        R.write_csv_options(late.write).csv(f"{work}/l0/user/batch=20240102T100000")
        return paths

    monkeypatch.setattr(R, "curate_landed", curate_then_land)
    first = _counts(R.daily_run(spark, tiny, "20240102T100000", work))
    monkeypatch.undo()
    assert FileSystem(spark).list_files(f"{work}/l0/user")
    second = _counts(R.daily_run(spark, tiny, "20240103T100000", work, runs=[]))
    assert second["user"][0] == late.count() and second["user"][1] > 0
    assert second["account_post"] == (0, 0)
    assert _curated_total(spark, work, "user") == first["user"][0] + late.count()
    assert FileSystem(spark).list_files(f"{work}/l0/user") == []


def _late_users(spark, root):
    return read_table(spark, root, "landed_users").select(*TABLE_COLUMNS["user"]).limit(5)


@pytest.mark.parametrize("rows", [0, 2])
def test_empty_and_undated_tables_read_back_with_int_dates(spark, tiny, rows):
    schema = curated_schema(spark, "account_post")
    undated = spark.createDataFrame([(None,) * len(schema)] * rows, schema)
    path = write_snapshot(undated, new_work_dir(spark, "test-undated") + "/t", DATE_KEYS)
    back = read_partitioned(spark, path, schema)
    assert back.count() == rows
    assert {f.name: f.dataType.simpleString() for f in back.schema if f.name in DATE_KEYS} == dict.fromkeys(DATE_KEYS, "int")
