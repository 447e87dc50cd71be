"""Market-direction models: training rows, features, fits and evaluation.

Every step is keyed by a *task*: a symbol, or a (symbol, fold) or
(symbol, year) pair when one symbol needs several fits.  Rows carry a role
(``train``, ``test`` or ``validate``); vocabulary, scaling and model only
ever see ``train`` rows of their task.
"""
