from wickline.cli import main
from wickline.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
