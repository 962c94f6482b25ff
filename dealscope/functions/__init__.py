"""functions of dealscope."""
