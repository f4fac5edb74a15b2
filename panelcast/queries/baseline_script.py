"""Standalone forecaster. Usage: baseline_script.py drift|last|mean ORIGIN HORIZON VALID_MONTHS

Reads series_id,t,rate CSV rows from stdin and writes series_id,tag,value rows to stdout.
"""

import csv
import math
import sys
from itertools import groupby

FORECAST_METHODS = {
    "drift": lambda rates, step: rates[-1]
    + step * (rates[-1] - rates[0]) / (len(rates) - 1),
    "last": lambda rates, step: rates[-1],
    "mean": lambda rates, step: sum(rates) / len(rates),
}


def main(method: str, origin: int, horizon: int, valid_months: int) -> None:
    forecast = FORECAST_METHODS[method]
    for series_id, rows in groupby(csv.reader(sys.stdin), key=lambda fields: fields[0]):
        rates = [float(rate) for _, _, rate in rows]
        train, validation = rates[:-valid_months], rates[-valid_months:]
        squared_errors = [
            (rate - forecast(train, step)) ** 2
            for step, rate in enumerate(validation, 1)
        ]
        print(f"{series_id},RMSE,{math.sqrt(sum(squared_errors) / valid_months)}")
        for offset in range(horizon):
            print(f"{series_id},{origin + offset},{forecast(rates, offset + 1)}")


if __name__ == "__main__":
    main(sys.argv[1], *map(int, sys.argv[2:]))
