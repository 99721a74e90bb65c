"""Field vocabulary of the sensor and station tables.

Every job names its columns through these tuples so that a projection is
always explicit and the parquet scan reads only what the job needs.
"""

from __future__ import annotations

# The 18 raw channels a device delivers, in table order.
CHANNELS: tuple[str, ...] = (
    "raw_adc_co_w",
    "raw_adc_co_a",
    "raw_adc_no_w",
    "raw_adc_no_a",
    "raw_adc_no2_w",
    "raw_adc_no2_a",
    "raw_adc_o3_w",
    "raw_adc_o3_a",
    "raw_opc_pm1",
    "raw_opc_pm10",
    "raw_opc_pm25",
    "raw_opc_sfr",
    "raw_opc_temperature",
    "opc_flow",
    "opc_humid",
    "opc_temp",
    "sht_temp",
    "sht_humid",
)

# Electrode pairs (working and auxiliary) of the four gas cells.
ELECTRODES: tuple[str, ...] = CHANNELS[:8]

# Inputs of the linear calibration: the NO2, NO and O3 electrodes and board climate.
LINEAR_FEATURES: tuple[str, ...] = (
    "raw_adc_no2_w",
    "raw_adc_no2_a",
    "raw_adc_no_w",
    "raw_adc_no_a",
    "raw_adc_o3_w",
    "raw_adc_o3_a",
    "sht_temp",
    "sht_humid",
)

# Gases whose working-minus-auxiliary difference is derived.
DIFFERENCE_GASES: tuple[str, ...] = ("no2", "no", "o3")
DIFFERENCES: tuple[str, ...] = tuple(f"{g}_w_a" for g in DIFFERENCE_GASES)

# Inputs of the tree and neighbour models: linear inputs plus the differences.
MODEL_FEATURES: tuple[str, ...] = LINEAR_FEATURES + DIFFERENCES

# Station pollutants as published.
POLLUTANTS: tuple[str, ...] = ("ref_no2", "ref_no", "ref_co", "ref_o3", "ref_pm10", "ref_pm25")

# Pollutants published in the one-minute station series.
MINUTE_POLLUTANTS: tuple[str, ...] = ("ref_no2", "ref_no", "ref_o3")

# The 27 fields of the correlation study: channels, differences, pollutants.
CORRELATION_FIELDS: tuple[str, ...] = CHANNELS + DIFFERENCES + POLLUTANTS

# Sensor-side rows and station-side columns of the cross-correlation slice (CO left out).
CROSS_ROWS: tuple[str, ...] = CHANNELS + DIFFERENCES
CROSS_COLUMNS: tuple[str, ...] = ("ref_no", "ref_no2", "ref_o3", "ref_pm10", "ref_pm25")

# Plausible closed ranges [min, max] for quality masking; values outside are blanked.
PLAUSIBLE_RANGES: dict[str, tuple[float, float]] = {
    "raw_adc_co_w": (260, 702),
    "raw_adc_co_a": (274, 361),
    "raw_adc_o3_w": (193, 245),
    "raw_adc_o3_a": (218, 247),
    "raw_adc_no2_w": (170, 258),
    "raw_adc_no2_a": (217, 246),
    "raw_adc_no_w": (224, 650),
    "raw_adc_no_a": (244, 527),
    "ref_no2": (0, 1800),
    "ref_no": (0, 1200),
    "ref_o3": (0, 1900),
    "ref_pm10": (0, 10000),
    "ref_pm25": (0, 10000),
}

# Bucket widths in minutes compared by the resolution sweep.
SWEEP_WIDTHS: tuple[int, ...] = (1, 5, 10, 15, 20, 30, 40, 50, 60, 70, 90, 100, 110, 120, 130, 150, 180)

# Value that marks a failed channel read.
SENTINEL = -999.0

# Station whose one-minute series feeds the resolution sweep.
MINUTE_STATION = "ST000-000"

KNOWN_RUN_FIELDS: tuple[str, ...] = CHANNELS + POLLUTANTS


def require_fields(fields, allowed, what: str = "field") -> list[str]:
    """Return ``fields`` as a list, failing before any read on an unknown name.

    Names are matched exactly (case matters) and must be strings.
    """
    out = list(fields)
    allowed_set = set(allowed)
    for f in out:
        if not isinstance(f, str):
            raise ValueError(f"{what} names must be strings, got {f!r}")
        if f not in allowed_set:
            raise ValueError(f"unknown {what} {f!r}; expected one of {sorted(allowed_set)}")
    return out
