"""The image detector against plain loops, and downloads against what the server answers."""

import numpy as np
from roadgauge.operators.detector import class_scores, load_detector
from roadgauge.plans import jobs
from roadgauge.sources.tables import read_table


def test_scores_equal_plain_loops(spark, data_dir):
    net = load_detector(read_table(spark, str(data_dir / "sf0.001"), "detector_weights"))
    image = np.random.default_rng(1).integers(0, 256, (96, 160)).astype(float)
    cells = np.zeros((24, 40, 8))
    for r in range(24):
        for c in range(40):
            for o in range(8):
                cells[r, c, o] = max(0, (image[4 * r:4 * r + 4, 4 * c:4 * c + 4] * net["conv/kernel"][:, :, o]).sum() + net["conv/bias"][o])
    for r, c, k in ((0, 0, 0), (18, 31, 4), (7, 20, 2)):
        want = ((cells[r:r + 6, c:c + 9] * net["head/kernel"][..., k]).sum() + net["head/bias"][k]) / net["head/scale"][0]
        assert np.isclose(class_scores(image[None], net)[0, r, c, k], want)


def test_boxes_lie_on_what_stands_out(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    images = {r.image_id: np.frombuffer(r.image[14:], np.uint8).reshape(96, 160).astype(float)
              for r in read_table(spark, folder, "camera_images").collect() if r.image and len(r.image) == 15374}
    boxes = jobs.detect_vehicles(spark, folder).collect()
    assert boxes and {b.class_id for b in boxes} <= {0, 2, 3, 5, 7} and {b.image_id for b in boxes} <= set(images)
    inside = []
    for b in boxes:
        apart = np.abs(images[b.image_id] - np.median(images[b.image_id], axis=1, keepdims=True))
        x1, y1, x2, y2 = (round(v) for v in b.bbox)
        inside.append(apart[y1:y2, x1:x2].mean() / apart.mean())
    assert np.median(inside) > 3
    assert len({(b.image_id, b.box_no) for b in boxes}) == len(boxes)


def test_every_camera_with_an_address_is_fetched(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = jobs.fetch_camera_frames(spark, folder)
    assert found.count() == jobs.latest_image_urls(spark, folder).count() and found.where("content IS NOT NULL").count() > 0
