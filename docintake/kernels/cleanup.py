"""Scan clean-up before OCR: binarise, denoise, deskew 8-bit grey pages.

- Binarise: Otsu's global threshold (the grey level that maximises the
  between-class variance of the histogram); ink becomes 0, paper 255.
- Denoise: 3 x 3 majority (median of a binary image), which removes isolated
  specks and fills pinholes without moving edges.
- Deskew: the angle within +-``max_angle`` degrees whose row projection of the
  ink is sharpest (largest sum of squared row counts), found on a coarse then
  a fine grid; the page is turned back by it, with paper filling the corners.
"""

from __future__ import annotations

import numpy as np


def otsu_threshold(grey: np.ndarray) -> int:
    """Grey level t such that pixels <= t are ink."""
    hist = np.bincount(grey.reshape(-1), minlength=256).astype(np.float64)
    total = hist.sum()
    if total == 0:
        return 127
    levels = np.arange(256, dtype=np.float64)
    w0 = np.cumsum(hist)
    w1 = total - w0
    m0 = np.cumsum(hist * levels)
    mu_t = m0[-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        between = (mu_t * w0 / total - m0) ** 2 / (w0 * w1 / total)
    between[(w0 == 0) | (w1 == 0)] = -1
    return int(np.argmax(between))


def binarise(grey: np.ndarray, threshold: int) -> np.ndarray:
    """Boolean ink mask."""
    return grey <= threshold


def majority(ink: np.ndarray) -> np.ndarray:
    """3 x 3 majority vote; outside the page counts as paper."""
    p = np.pad(ink.astype(np.uint8), 1)
    h, w = ink.shape
    votes = sum(p[dy:dy + h, dx:dx + w] for dy in range(3) for dx in range(3))
    return votes >= 5


def _score(ys: np.ndarray, xs: np.ndarray, angle: float, h: int, w: int) -> float:
    t = np.deg2rad(angle)
    rows = np.round(ys * np.cos(t) - xs * np.sin(t)).astype(np.int64)
    rows -= rows.min() if rows.size else 0
    counts = np.bincount(rows)
    return float((counts.astype(np.float64) ** 2).sum())


def skew_angle(ink: np.ndarray, max_angle: float = 5.0) -> float:
    """Estimated skew in degrees (positive: text lines rise to the right)."""
    ys, xs = np.nonzero(ink)
    if ys.size < 10:
        return 0.0
    h, w = ink.shape
    ys = h - 1 - ys.astype(np.float64)
    xs = xs.astype(np.float64)
    coarse = np.arange(-max_angle, max_angle + 1e-9, 0.5)
    best = max(coarse, key=lambda a: _score(ys, xs, a, h, w))
    fine = np.arange(best - 0.5, best + 0.5 + 1e-9, 0.05)
    return float(round(max(fine, key=lambda a: _score(ys, xs, a, h, w)), 2))


def rotate_mask(ink: np.ndarray, degrees: float) -> np.ndarray:
    """Turn the ink mask counter-clockwise by ``degrees`` about its centre (nearest sample)."""
    if abs(degrees) < 1e-9:
        return ink
    h, w = ink.shape
    t = np.deg2rad(degrees)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.mgrid[0:h, 0:w]
    dy, dx = cy - yy, xx - cx
    # Each output point takes the source point turned clockwise by the angle.
    sx = np.round(cx + dx * np.cos(t) + dy * np.sin(t)).astype(np.int64)
    sy = np.round(cy - (dy * np.cos(t) - dx * np.sin(t))).astype(np.int64)
    inside = (sx >= 0) & (sx < w) & (sy >= 0) & (sy < h)
    out = np.zeros_like(ink)
    out[inside] = ink[sy[inside], sx[inside]]
    return out


def clean(grey: np.ndarray, max_angle: float = 5.0) -> tuple[np.ndarray, int, float]:
    """(cleaned page as 0/255 grey, threshold, skew corrected in degrees)."""
    t = otsu_threshold(grey)
    ink = majority(binarise(grey, t))
    angle = skew_angle(ink, max_angle)
    straight = rotate_mask(ink, -angle)
    return np.where(straight, 0, 255).astype(np.uint8), t, angle
