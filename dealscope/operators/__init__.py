"""operators of dealscope."""
