"""Column expressions that decode a METAR report line into 20 typed fields.

The decoder keeps long-standing decoding conventions, quirks included, so
that reports decoded today compare with reports decoded before:

* only knots are read; ``VRB`` and ``MPS`` winds give nothing, and a
  three-digit speed such as ``270100KT`` reads as 701 degrees at 0 knots;
* visibility is statute miles times 1609, so ``1/2SM`` reads as 2 miles and
  metric visibility or ``CAVOK`` give nothing;
* a runway range such as ``R29/1200`` before the temperature group is read
  as temperature 29 and dew point 12;
* humidity is empty when either temperature is exactly 0;
* weather codes also match inside other words (``KBRO`` gives ``BR``);
* ``CB``/``TCU`` cloud suffixes are dropped and only four layers are kept.

Everything is a built-in expression; ``(?d)`` makes ``.`` and ``$`` treat
only ``\\n`` as a line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerobrief.functions.text import WS, blank_as_null

# Report patterns. Group numbers are noted where more than one is used.
STATION = rf"(?d)^METAR{WS}([A-Z]{{4}})"
DAY_TIME = rf"(?d){WS}([0-9]{{6}})Z"
WIND = r"(?d)([0-9]{3})([0-9]{2})(?:G([0-9]{2}))?KT"  # direction, speed, gust
WIND_VAR = r"(?d)([0-9]{3}V[0-9]{3})"
VISIBILITY = r"(?d)([0-9]{1,4})SM"
CLOUD = r"(?d)((?:FEW|SCT|BKN|OVC)[0-9]{3})"
TEMPERATURE = r"(?d)(M?[0-9]{2})/(M?[0-9]{2})"  # temperature, dew point
ALTIMETER = r"(?d)A([0-9]{4})"
WEATHER = r"(?d)([+-])?(RA|SN|FG|BR|TS|HZ|DZ)"  # intensity, phenomenon
REMARKS = rf"(?d)RMK{WS}(.+)$"

METERS_PER_MILE = 1609
HPA_PER_INCH = 33.8639


def _group(raw: Column, pattern: str, idx: int = 1) -> Column:
    return blank_as_null(F.regexp_extract(raw, pattern, idx))


def _int(col: Column) -> Column:
    return col.try_cast("int")


def _vapour(t: Column) -> Column:
    """Saturation vapour pressure by the Magnus formula, in hPa."""
    return F.lit(6.112) * F.pow(F.lit(2.71828), (F.lit(17.67) * t) / (t + F.lit(243.5)))


def wind_speed(raw: Column) -> Column:
    """The wind speed in knots that a report or a group of it gives."""
    return _int(_group(raw, WIND, 2))


def observation_columns(raw: Column) -> list[Column]:
    """The 20 observation columns for a report line, in saved order."""
    wind_dir = _int(_group(raw, WIND, 1))
    wind_gust = _int(_group(raw, WIND, 3))
    clouds = F.regexp_extract_all(raw, F.lit(CLOUD), 1)
    temp = _int(F.translate(_group(raw, TEMPERATURE, 1), "M", "-"))
    dew = _int(F.translate(_group(raw, TEMPERATURE, 2), "M", "-"))
    humidity = F.when(
        (temp != 0) & (dew != 0),
        F.round((F.lit(100.0) * _vapour(dew)) / _vapour(temp), 1),
    )
    pressure_inch = _int(_group(raw, ALTIMETER)) / F.lit(100)
    phenomena = F.regexp_extract_all(raw, F.lit(WEATHER), 2)
    return [
        _group(raw, STATION).alias("icao"),
        _group(raw, DAY_TIME).alias("day_time"),
        wind_dir.alias("wind_dir"),
        wind_speed(raw).alias("wind_speed"),
        wind_gust.alias("wind_gust"),
        _group(raw, WIND_VAR).alias("wind_var"),
        (_int(_group(raw, VISIBILITY)) * F.lit(METERS_PER_MILE)).alias("vis"),
        *[F.try_element_at(clouds, F.lit(i)).alias(f"cloud{i}") for i in range(1, 5)],
        temp.alias("temp"),
        dew.alias("dew"),
        humidity.alias("humidity"),
        F.round(pressure_inch * F.lit(HPA_PER_INCH), 1).alias("pressure_hpa"),
        pressure_inch.alias("pressure_inch"),
        F.when(F.size(phenomena) > 0, F.array_join(phenomena, ", ")).alias("wx_phenomena"),
        _group(raw, WEATHER, 1).alias("intensity"),
        _group(raw, REMARKS).alias("remarks"),
        raw.alias("raw_metar"),
    ]
