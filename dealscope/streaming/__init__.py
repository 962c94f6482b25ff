"""streaming of dealscope."""
