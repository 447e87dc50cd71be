"""Trade stream: flattening, candles and the candle table sinks."""
