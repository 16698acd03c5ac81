"""Straightforward single-machine versions of the online learners, used as a
brute-force check in the tests (small inputs only)."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

NUM = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
SNUM = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
WS = r"[ \t\n\x0b\f\r]*"


def parse_vector(value):
    m = re.fullmatch(rf"{WS}\[{WS}({NUM}){WS},{WS}({NUM}){WS}\]{WS}", value or "")
    return [float(m.group(1)), float(m.group(2))] if m else None


def parse_labeled(value):
    value = value or ""
    m = re.fullmatch(rf"{WS}\({WS}({SNUM}){WS},{WS}\[{WS}({SNUM}(?:{WS},{WS}{SNUM})*){WS}\]{WS}\){WS}", value)
    if m:
        return float(m.group(1)), [float(x) for x in re.split(rf"{WS},{WS}", m.group(2))]
    m = re.fullmatch(rf"{WS}({SNUM}){WS},{WS}({SNUM}(?:[ \t\n\x0b\f\r]+{SNUM})*){WS}", value)
    if m:
        return float(m.group(1)), [float(x) for x in m.group(2).split()]
    return None


def kmeans_brute_force(feed: pd.DataFrame, k: int = 5):
    train = feed[feed.channel == "train"].copy()
    train["features"] = train.value.map(parse_vector)
    train = train[train.features.notna()].sort_values("line_id")
    train["batch"] = train.received_at.dt.floor("s")
    centers = np.array(train.features.head(k).tolist(), dtype=float)
    init = centers.copy()
    weights = np.zeros(k)
    versions = []
    for batch, grp in train.sort_values(["batch", "line_id"]).groupby("batch", sort=True):
        pts = np.array(grp.features.tolist(), dtype=float)
        assign = [min(range(k), key=lambda j: (sum((p - centers[j]) ** 2), j)) for p in pts]
        for j in range(k):
            mine = pts[[a == j for a in assign]]
            if len(mine):
                centers[j] = (centers[j] * weights[j] + mine.sum(axis=0)) / (weights[j] + len(mine))
                weights[j] += len(mine)
        big, small = int(np.argmax(weights)), int(np.argmin(weights))
        if weights[small] < 1e-8 * weights[big]:
            w = (weights[big] + weights[small]) / 2
            weights[big] = weights[small] = w
            x = centers[big].copy()
            p = 1e-14 * np.maximum(np.abs(x), 1.0)
            centers[big], centers[small] = x + p, x - p
        versions.append((batch, centers.copy(), weights.copy()))
    return init, versions


def regression_brute_force(feed: pd.DataFrame):
    train = feed[feed.channel == "train"].copy()
    train["parsed"] = train.value.map(parse_labeled)
    train = train[train.parsed.map(lambda p: p is not None and len(p[1]) == 1)]
    train["batch"] = train.received_at.dt.floor("s")
    theta = np.zeros(2)
    out = []
    for batch, grp in train.groupby("batch", sort=True):
        X = np.array([[p[1][0], 1.0] for p in grp.parsed])
        y = np.array([p[0] for p in grp.parsed])
        n = len(y)
        for t in range(1, 51):
            grad = sum((X[i] @ theta - y[i]) * X[i] for i in range(n)) / n
            new = theta - 0.1 / math.sqrt(t) * grad
            change = np.linalg.norm(new - theta)
            theta = new
            if t >= 2 and change < 0.001 * max(np.linalg.norm(theta), 1.0):
                break
        out.append((batch, theta[0], theta[1], n))
    return out
