from aerobrief.operators.weather import decode_observations

CASES = [
    ("every field; the fifth cloud layer is dropped",
     "METAR KJFK 121251Z 27015G25KT 240V300 10SM -RA FEW020 SCT040 BKN080 OVC120 OVC250 15/05 A2992 RMK AO2 SLP132",
     {"icao": "KJFK", "day_time": "121251", "wind_dir": 270, "wind_speed": 15, "wind_gust": 25,
      "wind_var": "240V300", "vis": 16090, "cloud1": "FEW020", "cloud2": "SCT040", "cloud3": "BKN080",
      "cloud4": "OVC120", "temp": 15, "dew": 5, "humidity": 51.2, "pressure_hpa": 1013.2,
      "pressure_inch": 29.92, "wx_phenomena": "RA", "intensity": "-", "remarks": "AO2 SLP132"}),
    ("metric groups are ignored; a zero dew point gives no humidity",
     "METAR OIII 121300Z VRB03KT 9999 FEW035CB 08/M00 Q1021",
     {"icao": "OIII", "day_time": "121300", "cloud1": "FEW035", "temp": 8, "dew": 0}),
    ("no prefix; fractional miles; the station name reads as mist",
     "KBRO 121253Z 00000KT 1/2SM +TSRA M02/M05 A3001",
     {"day_time": "121253", "wind_dir": 0, "wind_speed": 0, "vis": 3218, "temp": -2, "dew": -5,
      "humidity": 79.9, "pressure_hpa": 1016.3, "pressure_inch": 30.01, "wx_phenomena": "BR, TS, RA"}),
    ("three-digit wind speed; the runway range reads as temperature",
     "METAR OIIE 120300Z 270100KT 0800 R29/1200 FG 03/03 Q1018",
     {"icao": "OIIE", "day_time": "120300", "wind_dir": 701, "wind_speed": 0, "temp": 29, "dew": 12,
      "humidity": 35.0, "wx_phenomena": "FG"}),
    ("empty", "", {}),
    ("null line", None, {}),
]

FIELDS = ["icao", "day_time", "wind_dir", "wind_speed", "wind_gust", "wind_var", "vis", "cloud1",
          "cloud2", "cloud3", "cloud4", "temp", "dew", "humidity", "pressure_hpa", "pressure_inch",
          "wx_phenomena", "intensity", "remarks"]


def test_golden_observations(spark):
    df = spark.createDataFrame([(i, raw) for i, (_, raw, _) in enumerate(CASES)], "report_id long, raw string")
    out = {r["report_id"]: r for r in decode_observations(df).collect()}
    for i, (name, raw, expect) in enumerate(CASES):
        row = out[i]
        assert row["raw_metar"] == raw
        for f in FIELDS:
            assert row[f] == expect.get(f), (name, f, row[f])


def test_decode_observations_plan_is_jvm_only(spark):
    df = spark.createDataFrame([(1, "METAR KJFK 121251Z 27015KT")], "report_id long, raw string")
    plan = decode_observations(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
