{{window_trades}}
