"""Models trained on earlier months. Each is fitted, saved, and then loaded for prediction.

All models are fitted on exact counts rather than sampled or shuffled rows, so training is
deterministic and the cost after the first aggregation does not grow with the number of lines.
"""
