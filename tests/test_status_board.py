"""The status board against the full tables of observations and forecasts."""

from roadgauge.plans import jobs


def test_board_has_each_cameras_latest_state(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    board = {r["camera_id"]: r for r in jobs.camera_status_board(spark, folder).collect()}
    cameras = spark.read.parquet(f"{folder}/cameras.parquet").select("camera_id").collect()
    assert sorted(board) == sorted(r["camera_id"] for r in cameras)
    last = {}
    for r in jobs.clean_observations(spark, folder).collect():
        key = (r["ts"], r["kafka_ts"], r["topic"], r["partition"], r["offset"])
        if r["camera_id"] in board and key > last.get(r["camera_id"], (key[:0], 0))[0]:
            last[r["camera_id"]] = (key, r["car"] + r["motorbike"] + r["bus"] + r["truck"])
    newest = {}
    for r in jobs.window_forecast_batch(spark, folder).collect():
        seen = last.get(r["camera_id"])
        if seen and r["window_start"] <= seen[0][0] < r["window_end"]:
            newest[r["camera_id"]] = max(newest.get(r["camera_id"], (r["window_start"], 0)), (r["window_start"], r["predicted_grade"]))
    assert newest and last
    for camera, r in board.items():
        seen = last.get(camera)
        assert (r["last_ts"], r["total_vehicles"]) == ((seen[0][0], seen[1]) if seen else (None, None))
        assert r["forecast_grade"] == (newest[camera][1] if camera in newest else None)
